"""Pack documents into fixed-length training sequences with little padding.

Initially, only documents longer than a sequence are split. Minimum bin slack packing is run on the
histogram of chunk lengths, which has at most one row per length. Each chunk is then assigned a
position from its rank among chunks of the same length. Windows that whole chunks cannot fill well
are concatenated instead of padded, at the cost of one extra split per resulting sequence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from tabulark.llm.bin_slack import PackingPattern, plan_windows, lay_out_windows
from tabulark.llm.execution import (
    select_id_and_text,
    materialize,
    split_text_batches,
    unique_column_name,
)
from tabulark.llm.ragged import concat_ranges
from tabulark.llm.tokenization import broadcast_encoder
from tabulark.runtime import collect_bounded, literal_table

CAPACITY = 2048
EOS_TOKEN_ID = 1
MAX_PADDING = 0.005
MANIFEST_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]

_CHUNK_COLUMNS = MANIFEST_COLUMNS[:5]
_ID_BYTES = 4
_MIN_SALTS = 256
_CHUNKS_PER_SALT = 1_000_000


def chunk_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its token ``ids`` as
    little-endian uint32 values. A null or empty text yields only ``end_id``. Input rows are not
    deduplicated; rows with a null id are dropped.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = encoder().encode(batch["text"])
            ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
            doc_tokens = tokens.lengths + 1
            n_chunks = -(-doc_tokens // capacity)
            starts = capacity * concat_ranges(0 * n_chunks, n_chunks)
            doc_tokens = np.repeat(doc_tokens, n_chunks)
            lengths = np.minimum(doc_tokens - starts, capacity)
            offsets = _ID_BYTES * np.concatenate([[0], np.cumsum(lengths)])
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_chunks)
            yield pa.record_batch(
                [doc_ids, starts, lengths, doc_tokens, token_bytes.cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each :func:`chunk_documents` row.

    For any length distribution, padding stays below the ``max_padding`` fraction plus one sequence;
    chunks are split in two where needed to meet that bound. Other columns are preserved, and the
    result does not depend on partitioning. Empty input produces no rows.
    """
    return _split_overflow(_assign_offsets(chunks, capacity, max_padding), capacity)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Add a CRC32 checksum to each packed chunk and select ``MANIFEST_COLUMNS`` plus ``ids``."""
    return packed.withColumn("ids_crc32", crc32("ids")).select(*MANIFEST_COLUMNS, "ids")


def packing_manifest(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return the positions :func:`pack_chunks` assigns, with a checksum of each chunk's token ids.

    Token ids are larger than the source text, so they are not stored or shuffled with the chunks.
    Only documents with a chunk that must be split are tokenized again.
    """

    def build_chunks(texts: DataFrame) -> DataFrame:
        chunks = chunk_documents(
            texts, tokenizer_path=tokenizer_path, capacity=capacity, end_id=end_id
        )
        return chunks.withColumn("ids_crc32", crc32("ids"))

    texts = select_id_and_text(docs, id_col, text_col)
    assigned = materialize(
        "laid_out",
        _assign_offsets(build_chunks(texts).drop("ids"), capacity, max_padding),
    )
    fits = col("offset") + col("length") <= capacity
    overflow = materialize("overhanging", assigned.filter(~fits))
    retokenized = build_chunks(texts.join(overflow, "doc_id", "left_semi"))
    retokenized = retokenized.join(
        overflow, _CHUNK_COLUMNS, "left_semi"
    ).dropDuplicates(_CHUNK_COLUMNS)
    split_chunks = with_checksums(
        _split_overflow(overflow.join(retokenized, _CHUNK_COLUMNS), capacity)
    )
    return (
        assigned.filter(fits).select(*MANIFEST_COLUMNS).union(split_chunks.drop("ids"))
    )


def padded_length(n_tokens: Column, capacity: int = CAPACITY) -> Column:
    """Return the padded length: ``n_tokens`` if it is a power of two, otherwise ``capacity``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and chunk ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    n_bytes = (_ID_BYTES * padded_length(col("n_tokens"), capacity)).cast("int")
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.withColumn("ids", rpad("ids", n_bytes, padding))


def _assign_offsets(chunks: DataFrame, capacity: int, max_padding: float) -> DataFrame:
    """Assign each chunk a sequence and offset. Chunks from underfilled windows may overflow.

    Chunks of the same length are ranked in salted groups to avoid skew when most share a length.
    """
    chunks = materialize("pieces", chunks.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(chunks.groupBy("length").count(), capacity, "piece lengths")
    )
    slots = literal_table(
        chunks.sparkSession,
        _slot_runs(
            lay_out_windows(plan_windows(histogram, capacity), capacity, max_padding)
        ),
        "size long, first_rank long, end_rank long, origin long, stride long, copies long",
    )
    n_salts = max(
        _MIN_SALTS, math.ceil(max(histogram.values(), default=0) / _CHUNKS_PER_SALT)
    )
    salt = pmod(xxhash64("doc_id", "start"), lit(n_salts))
    salted = chunks.select("length", salt.alias("salt"), struct("*").alias("piece"))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked = salted.withColumn("place", row_number().over(rank_window) - 1)
    ranked = ranked.join(group_offsets, ["length", "salt"])

    rank = col("earlier") + col("place")
    in_rank_range = (rank >= col("first_rank")) & (rank < col("end_rank"))
    slot = rank - col("first_rank")
    window_idx = call_function("div", slot, "copies")
    copy_idx = slot % col("copies")
    position = col("origin") + window_idx * col("stride") + copy_idx * col("length")
    return ranked.join(
        broadcast(slots), (col("length") == col("size")) & in_rank_range
    ).select(
        "piece.*",
        call_function("div", position, lit(capacity)).alias("sequence_id"),
        (position % capacity).alias("offset"),
    )


def _split_overflow(chunks: DataFrame, capacity: int) -> DataFrame:
    """Split chunks that overflow a sequence, moving the tail to the start of the next sequence."""
    tail_col = unique_column_name(chunks, "is_tail")
    is_tail = col(tail_col)
    remaining = capacity - col("offset")
    tail_flags = when(col("length") > remaining, lit([False, True])).otherwise(
        lit([False])
    )
    n_skipped = when(is_tail, remaining).otherwise(0)
    length = when(is_tail, col("length") - remaining).otherwise(
        least("length", remaining)
    )
    updates = {
        "start": col("start") + n_skipped,
        "length": length,
        "ids": substr("ids", _ID_BYTES * n_skipped + 1, _ID_BYTES * length),
        "sequence_id": col("sequence_id") + is_tail.cast("long"),
        "offset": when(is_tail, 0).otherwise(col("offset")),
    }
    return (
        chunks.withColumn(tail_col, explode(tail_flags))
        .withColumns(updates)
        .drop(tail_col)
    )


def _slot_runs(layout: list[tuple[PackingPattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and slot layout for each chunk length in each packing pattern.

    Each pattern leaves too few chunks of some length to be reused, so the number of patterns is
    bounded by about ``capacity * log(capacity)``, regardless of corpus size.
    """
    next_rank, pattern_start = Counter(), 0
    for pattern, stride in layout:
        origin = pattern_start
        for length, copies in pattern.counts.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.windows
            yield length, first_rank, next_rank[length], origin, stride, copies
            origin += copies * length
        pattern_start += pattern.windows * stride
