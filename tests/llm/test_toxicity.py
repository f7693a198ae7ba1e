"""Test the CRF against brute force and toxicity scores on held-out data. Toxic terms are invented."""

import random
from itertools import product

import numpy as np
import pytest

from tabulark.llm.crf import TaggedChains, forward_backward
from tabulark.llm.jobs import toxicity_scores
from tabulark.llm.tables import read_corpus_table
from tabulark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tabulark.runtime import literal_table
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import auc, to_pandas, to_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnak", "snivlet", "muckwit"]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_marginals_and_likelihood_match_brute_force(coupling):
    emissions = np.random.default_rng(1).normal(-1, 2, 10)
    has_previous = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    tags = np.array(list(product([False, True], repeat=10)))
    probs = np.exp(
        tags @ emissions + coupling * (tags & np.roll(tags, 1, 1) & has_previous).sum(1)
    )
    probs /= probs.sum()
    assert forward_backward(
        emissions, has_previous, coupling
    ).marginals == pytest.approx(probs @ tags)

    chains = TaggedChains(
        np.arange(10)[:, None], np.arange(10), has_previous, tags[411], np.ones(10)
    )
    params = np.append(emissions, [0, coupling])
    assert chains.loss(params, 0)[0] == pytest.approx(-np.log(probs[411]))
    steps = 1e-4 * np.eye(12)
    central_diffs = [
        chains.loss(params + h, 1)[0] - chains.loss(params - h, 1)[0] for h in steps
    ]
    assert chains.loss(params, 1)[1] == pytest.approx(
        np.array(central_diffs) / 2e-4, abs=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = [" ".join(rng.choices(INSULTS, k=3 * (n % 5 == 0))) for n in range(300)]
    rows = [
        (n, f"{generate_text(n, 40, 300)} {insults[n]} {generate_text(-n, 30, 300)}")
        for n in range(300)
    ]
    rows += [
        (n, f"innocent bystander {generate_text(0, 60)} muckwit grobnak")
        for n in range(300, 900, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 0),
        (901, 0),
    ]
    docs = documents(spark, [*rows, rows[0], (901, None), (None, "muckwit")])
    return fit_toxicity(docs, literal_table(spark, labels, LABEL_SCHEMA))


def test_spans_cover_toxic_terms(spark, model):
    text = f"İ😀 {generate_text(1000, 20, 300)} Grobnak, MUCKWIT! innocent bystander snivlet"
    ((_, score, _, expected_toxic_words, spans),) = to_tuples(
        score_toxicity(documents(spark, [(1, text)]), model)
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Grobnak, MUCKWIT",
        "snivlet",
    ]
    assert score > 0.7 and expected_toxic_words == pytest.approx(3, abs=0.3)


def test_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000, 300)
    rows = [
        *enumerate([*BLANK_TEXTS, long_text, long_text + " muckwit"]),
        *[(None, " ".join(INSULTS))] * 2,
    ]
    docs = documents(spark, rows)
    results_by_id = {row[0]: row for row in to_tuples(score_toxicity(docs, model))}
    assert all(results_by_id[n][1] < 0.1 and not results_by_id[n][4] for n in range(4))
    assert results_by_id[4][4][0]["start"] == len(long_text) + 1
    clean_df = drop_toxic(docs.where("doc_id IS DISTINCT FROM 4"), model)
    assert clean_df.columns == docs.columns and sorted(
        row[0] for row in to_tuples(clean_df)
    ) == [0, 1, 2, 3]
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.3), (1, 0.7, 1)]
)
def test_fit_with_null_labels_or_single_class(spark, label, low, high):
    docs = documents(spark, [(n, generate_text(n, 5 * n)) for n in range(5)])
    fitted_model = fit_toxicity(
        docs, literal_table(spark, [(n, label) for n in range(5)], LABEL_SCHEMA)
    )
    assert all(
        low <= row[1] <= high for row in to_tuples(score_toxicity(docs, fitted_model))
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    held_out = to_pandas(
        toxicity_scores(spark, medium_dir).where("held_out").join(labels, "doc_id")
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert auc(held_out.toxic, held_out.score) > 0.85
