"""Test benchmark decontamination against brute-force containment over all document-item pairs."""

import re

from tabulark.llm.decontamination import drop_contaminated, find_contamination
from tabulark.llm.jobs import benchmark_leaks, read_documents
from tabulark.llm.tables import read_corpus_table
from tabulark.runtime import literal_table
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, to_tuples

ITEM_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    return [
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item in shingled_items
        if item and 5 * len(item & doc) >= 4 * len(item)
    ]


def test_job_matches_brute_force(spark, medium_dir):
    docs = to_tuples(read_documents(spark, medium_dir).select("doc_id", "text"))
    expected = reference_matches(
        docs, to_tuples(read_corpus_table(spark, medium_dir, "benchmark"))
    )
    assert expected
    assert_rows_equal(benchmark_leaks(spark, medium_dir), expected)


def test_partial_matches_and_edge_cases_with_single_and_multiple_indexes(spark):
    items = [(size, generate_text(size, size)) for size in (3, 5, 6, 14, 24, 64, 300)]
    items += [items[-1], (1, items[-1][1]), *enumerate(BLANK_TEXTS, 400)]
    docs = list(
        enumerate(
            [
                *BLANK_TEXTS,
                items[0][1],
                generate_text(9, 50_000) + " " + items[3][1].upper(),
            ]
        )
    )
    for size, text in items[:7]:
        words = text.split()
        for start in range(6):
            docs.append(
                (
                    100 * size + start,
                    f"{generate_text(start, 40)} {', '.join(words[start:])}!",
                )
            )
        swapped_halves = " ".join(
            [*words[size // 2 :], generate_text(-size, 900), *words[: size // 2]]
        )
        docs += [(100 * size + 9, swapped_halves)] * 2
    expected = reference_matches(docs, items)
    assert 0.8 in [row[-1] for row in expected]
    docs_df = documents(spark, docs)
    benchmark_df = literal_table(spark, [*items, (None, "w1")], ITEM_SCHEMA)
    assert_rows_equal(find_contamination(docs_df, benchmark_df), expected)
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df, index_bytes=3000), expected
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, index_bytes=3000)
    assert clean_df.columns == docs_df.columns
    contaminated_ids = {row[0] for row in expected}
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [doc for doc in docs if doc[0] not in contaminated_ids],
    )


def test_empty_benchmark_or_corpus(spark):
    docs = documents(spark, [(None, "a b c d e")])
    assert drop_contaminated(docs, literal_table(spark, [], ITEM_SCHEMA)).count() == 1
    items = literal_table(spark, [(1, "a b c d e")], ITEM_SCHEMA)
    assert to_tuples(find_contamination(docs, items)) == [(None, 1, 1, 1, 1.0)]
    assert find_contamination(documents(spark, []), items).count() == 0
    assert (
        find_contamination(documents(spark, enumerate(BLANK_TEXTS)), items).count() == 0
    )
