"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import pytest

from tabulark.llm.exchange import Exchange
from tabulark.llm.jobs import read_documents, repeated_passages
from tabulark.llm.substrings import drop_repeats, find_repeats
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import to_tuples


def reference_substring_dedup(
    rows: list[tuple], window: int
) -> list[tuple[int, int, int, list[bytes]]]:
    tokenized_docs = sorted(
        (doc_id, (text or "").encode().split()) for doc_id, text in rows
    )
    first_doc_by_window, results = {}, []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), retained_words))
    return sorted(results)


def collect_dedup_results(df) -> list[tuple[int, int, int, list[bytes]]]:
    rows = to_tuples(df)
    assert all(
        sum(s["end"] - s["start"] for s in spans) == removed_count
        for _, _, removed_count, spans, _ in rows
    )
    return sorted(
        (doc_id, word_count, removed_count, text.encode().split())
        for doc_id, word_count, removed_count, _, text in rows
    )


def test_job_matches_brute_force(spark, medium_dir):
    expected = reference_substring_dedup(
        to_tuples(read_documents(spark, medium_dir).select("doc_id", "text")), 50
    )
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
    digests = [
        (*row[:3], hashlib.sha256(b" ".join(row[3])).hexdigest()) for row in expected
    ]
    assert (
        sorted(to_tuples(repeated_passages(spark, medium_dir).drop("removed")))
        == digests
    )


def test_all_window_alignments_and_edge_case_rows(spark, as_at_scale):
    rows = list(
        enumerate(
            [
                *BLANK_TEXTS,
                "la " * 300,
                "la " * 49,
                "la\t" * 50,
                generate_text(0, 60_000),
            ]
        )
    )
    rows += [
        (9, generate_text(0, 60_000) + " é"),
        (9, generate_text(0, 70)),
        (9, generate_text(0, 70)),
        (9, generate_text(1, 70)),
    ]
    for offset in range(26):
        for length in (49, 50):
            passage = generate_text(100 * length + offset, length)
            first_id = 1000 * length + 2 * offset
            rows += [
                (first_id, f"{generate_text(first_id, offset)} {passage}"),
                (first_id + 1, f"x {passage} y"),
            ]
    actual = collect_dedup_results(
        find_repeats(documents(spark, [*rows, (None, generate_text(1, 70))]))
    )
    assert actual == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize(
    "window, exchange", [(7, Exchange(5, 1)), (10, Exchange(3, 3))]
)
def test_dense_repeats_with_single_and_multi_hop_shuffles(spark, window, exchange):
    rng = random.Random(window)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(150)]
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(60), vocabulary=3))
        for doc_id in ids
    ]
    actual = find_repeats(documents(spark, rows, 6), window=window, exchange=exchange)
    assert collect_dedup_results(actual) == reference_substring_dedup(rows, window)


def test_drop_repeats_preserves_whitespace_and_columns(spark):
    rows = [
        *enumerate(["a b c", "é\n\na  b c\nz ", "a b c", None, "x a b c "], 1),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_repeats(docs, window=3)
    assert deduplicated_df.columns == docs.columns
    texts = dict(to_tuples(deduplicated_df.select("doc_id", "text")))
    assert texts == {1: "a b c", 2: "é\n\nz ", 4: None, 5: "x"}


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).count() == 0
