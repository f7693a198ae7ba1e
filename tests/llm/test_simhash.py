"""Test SimHash grouping against reference fingerprints and brute-force connected components."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import bktree
from tabulark.llm.components import connected_components
from tabulark.llm.jobs import near_duplicates, read_documents
from tabulark.llm.ragged import Ragged
from tabulark.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    blocking_masks,
)
from tabulark.runtime import literal_table
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import to_tuples

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    groups = {fingerprint: {fingerprint} for _, fingerprint in rows}
    for left, right in combinations(groups, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= 3 and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, fingerprint, min(j for j, v in rows if v in groups[fingerprint]))
        for i, fingerprint in rows
    )


def generate_clustered_fingerprints(
    rng: random.Random, num_clusters: int, count: int
) -> list[int]:
    centers = [rng.getrandbits(64) for _ in range(num_clusters)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(count)
    ]
    return (
        np.array([rng.choice(centers) ^ mask for mask in flip_masks], np.uint64)
        .view(np.int64)
        .tolist()
    )


def test_job_matches_brute_force(spark, small_dir):
    texts = to_tuples(read_documents(spark, small_dir).select("doc_id", "text"))
    expected = reference_groups([(i, reference_fingerprint(text)) for i, text in texts])
    assert any(i != group for i, _, group in expected)
    actual = sorted(to_tuples(near_duplicates(spark, small_dir)))
    assert actual == [
        (i, f"{fingerprint:016x}", group) for i, fingerprint, group in expected
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *BLANK_TEXTS,
        "One",
        "oNE",
        "É b",
        "é b",
        "a\x0bb\xa0c d",
        long_text,
        long_text + " end",
    ]
    rows = [*enumerate(texts), (3, "One")]
    actual = to_tuples(near_duplicate_groups(documents(spark, [*rows, (None, "One")])))
    expected = reference_groups([(i, reference_fingerprint(text)) for i, text in rows])
    assert (
        sorted(
            (i, fingerprint & UINT64_MASK, group) for i, fingerprint, group in actual
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "A B C"), (3, None), (4, ""), (None, "x")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(to_tuples(deduplicated_df.select("doc_id", "text", "rank"))) == [
        (1, "a b c", "other"),
        (3, None, "other"),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bound", [0, 10**6])
def test_skewed_buckets_are_sharded_without_losing_matches(
    spark, as_at_scale, monkeypatch, bound
):
    monkeypatch.setattr("tabulark.llm.simhash.BROADCAST_FINGERPRINTS", bound)
    rows = list(enumerate(generate_clustered_fingerprints(random.Random(2), 3, 600)))
    df = literal_table(spark, rows, "doc_id long, fingerprint long")
    assert sorted(to_tuples(group_fingerprints(df, shard_size=16))) == reference_groups(
        rows
    )


def test_components_merge_across_partitions(spark):
    path = random.Random(3).sample(range(-40, 40), 80)
    edges = [*zip(path, path[1:]), *((100, leaf) for leaf in range(50, 100)), (7, 7)]
    actual = connected_components(
        literal_table(spark, edges, "node long, root long"), 40
    )
    expected = {node: -40 for node in range(-39, 40)} | {
        node: 50 for node in range(51, 101)
    }
    assert sorted(to_tuples(actual)) == sorted(expected.items())


@settings(max_examples=25, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(0, 8))
def test_bktree_radius_search_matches_brute_force(rng, radius):
    rows = [
        np.unique(generate_clustered_fingerprints(rng, 2, size)) for size in (1, 40, 90)
    ]
    trees = Ragged.of_rows(rows, np.int64)
    hits = bktree.search(trees, bktree.build_trees(trees), trees, radius)
    actual = [
        pair for left, right in hits for pair in zip(left.tolist(), right.tolist())
    ]
    pairs = [(a, b) for row in rows for a in row.tolist() for b in row.tolist()]
    expected = [
        (a, b) for a, b in pairs if 0 < ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("size, count", [(10**3, 4), (10**8, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_a_blocking_key_unchanged(size, count):
    masks = blocking_masks(size, 3)
    assert len(masks) == count
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)
