"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints within the Hamming radius match on some blocks of bits (Manku et al. 2007), so only
those with the same blocking key need to be compared. That key, the ``route`` column, hashes a
combination of blocks and their bit values. The distinct fingerprints for each key are split into
shards of bounded size. Each shard is indexed in a BK-tree, which is broadcast to the shards with
the same key and queried with their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from tabulark.functions.columns import ColumnOrName, column
from tabulark.llm import bktree
from tabulark.llm.bktree import BITS
from tabulark.llm.components import EDGES, connected_components, contract_edges
from tabulark.llm.execution import apply_to_text, materialize, unique_column_name
from tabulark.llm.ragged import Ragged
from tabulark.llm.words import to_utf8_bytes
from tabulark.runtime import estimate_task_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1024
BROADCAST_FINGERPRINTS = 1_000_000
HASH_SEED = 42

_COMPARISONS_PER_TASK = 500_000_000
_SHINGLE_BATCH_SIZE = 1 << 15
_TARGET_BUCKET_SIZE = 64


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if over half of the shingle hashes set it.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a
    shingle is treated as a single shingle. Null texts and texts with no words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        votes = np.array(
            [
                _bit_votes(text.lower().split(), shingle_words)
                for text in to_utf8_bytes(texts)
            ]
        )
        return np.packbits(votes > 0, axis=1).view("<i8").ravel()

    return apply_to_text(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, with an edge between fingerprints whose Hamming distance is
    at most ``max_distance``. Texts with no words therefore share one group. Duplicate input rows
    each produce an output row; rows with a null id are excluded.
    """
    fingerprints = docs.filter(column(id_col).isNotNull()).select(
        column(id_col).cast("long").alias("doc_id"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize("fingerprints", fingerprints), max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Compute :func:`near_duplicate_groups` from a DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so exact duplicates add nothing to the search cost.
    """
    distinct = materialize(
        "distinct",
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
    )
    masks = blocking_masks(distinct.count(), max_distance)
    trees = materialize("trees", _build_shard_trees(distinct, masks, shard_size))
    edges = _find_duplicate_edges(trees, max_distance, shard_size)
    components = connected_components(edges).toDF("fingerprint", "root")

    with_roots = distinct.join(components, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = with_roots.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If rows share an id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id"))
        .select("doc_id")
        .toDF(id_col)
    )
    rank_col = unique_column_name(docs, "rank")
    id_window = Window.partitionBy(column(id_col)).orderBy(column(text_col))
    ranked = docs.join(canonical_ids, id_col, "left_semi").withColumn(
        rank_col, row_number().over(id_window)
    )
    return ranked.filter(column(rank_col) == 1).select(*map(column, docs.columns))


def blocking_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    With ``max_distance + k`` blocks, at least ``k`` must be identical. Larger inputs use a larger
    ``k`` to keep buckets small; the choice of ``k`` does not affect which pairs are found.
    """
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4}.")
    for n_matching in range(1, 5):
        if n_fingerprints <= _TARGET_BUCKET_SIZE << (
            BITS * n_matching // (max_distance + n_matching)
        ):
            break
    n_blocks = max_distance + n_matching
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the count of ones minus the count of zeros at each bit of the shingle hashes."""
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        ones = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * ones.astype(np.int64) - len(batch)
    return votes


def _build_shard_trees(
    distinct: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Build one BK-tree per shard for each blocking key with more than one fingerprint."""
    fingerprint = col("fingerprint")
    blocking_keys = [
        xxhash64(lit(mask), fingerprint.bitwiseAND(lit(mask))) for mask in masks
    ]
    keyed = distinct.select(fingerprint, explode(array(*blocking_keys)).alias("route"))
    bucket_sizes = keyed.groupBy("route").count().filter(col("count") > 1)
    shard_counts = bucket_sizes.select(
        "route", ceil(col("count") / shard_size).alias("shards")
    )
    shards = (
        keyed.join(shard_counts, "route")
        .withColumn("shard", pmod(xxhash64(fingerprint), "shards"))
        .repartition("route", "shard")
        .groupBy("route", "shard", "shards")
        .agg(sort_array(collect_list(fingerprint)).alias("members"))
    )

    def with_parents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            parents = bktree.build_trees(Ragged.of_lists(batch["members"]))
            yield batch.append_column("parents", parents.to_lists())

    return shards.mapInArrow(
        with_parents,
        "route long, shard long, shards long, members array<long>, parents array<int>",
    )


def _find_duplicate_edges(
    trees: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Query each tree with its own shard and all later shards that share its blocking key.

    Trees needed by other shards are broadcast if small enough; otherwise a shuffle join is used.
    """
    shard = col("shard")
    shared_trees = trees.filter(shard < col("shards") - 1)
    probes = trees.filter(shard > 0).select(
        "route",
        explode(sequence(lit(0), shard - 1)).alias("shard"),
        shard.alias("reader"),
        col("members").alias("probes"),
    )
    n_shared_trees, n_shard_pairs = trees.agg(count_if(shard > 0), F.sum(shard)).first()
    n_tasks = estimate_task_count(
        trees.sparkSession, (n_shard_pairs or 0) * shard_size**2, _COMPARISONS_PER_TASK
    )
    pair_keys = ["route", "shard", "reader"]
    probes = probes.repartition(n_tasks, *pair_keys)
    if n_shared_trees * shard_size <= BROADCAST_FINGERPRINTS:
        joined = probes.join(broadcast(shared_trees), ["route", "shard"])
    else:
        replicated = shared_trees.withColumn(
            "reader", explode(sequence(shard + 1, col("shards") - 1))
        )
        joined = probes.join(replicated.repartition(n_tasks, *pair_keys), pair_keys)
    cross_shard = joined.select("members", "parents", "probes")
    within_shard = trees.select("members", "parents", col("members").alias("probes"))

    def search_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            pairs
            for batch in _split_batches(batches)
            for pairs in bktree.search(
                *map(Ragged.of_lists, batch.columns), max_distance
            )
        )

    return within_shard.union(cross_shard).mapInArrow(search_trees, EDGES)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )
