"""A multi-hop shuffle for grouping by key when a corpus has one key per word.

One shuffle row per key would be many times larger than the text. Entries are therefore batched into
compressed packets, one per text slice and bucket. When there are more buckets than a slice can
fill, entries are routed over several hops, each resolving one more digit of the bucket id. Each
key's entries are prefiltered before every hop, so bucket size does not grow with key frequency.
Selected entries are then routed the same way to the buckets of their documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tabulark.llm.execution import split_text_batches
from tabulark.llm.ragged import Ragged, run_bounds
from tabulark.llm.words import mix64

# Row indices of the int64 entry matrix, which has one column per entry. DETAIL is caller-defined.
DOC, VERSION, POSITION, KEY, DETAIL = range(5)
FAN_OUT = 8192

_ENTRY_FIELD_COUNT = 5
_BUCKET_SHIFT = 32
_PACKET_SCHEMA = "target long, is_chosen boolean, entries binary"

SelectionRule = Callable[[np.ndarray], np.ndarray]
Prefilter = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """A shuffle into ``fan_out ** hops`` buckets, each processed by a single task."""

    fan_out: int
    hops: int

    @classmethod
    def with_buckets(cls, min_buckets: int, fan_out: int = FAN_OUT) -> Exchange:
        """Create an exchange with at least ``min_buckets`` buckets, using the fewest hops."""
        hops = max(1, math.ceil(math.log(min_buckets, fan_out)))
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce hashes to shuffle keys made of a bucket id and 32 additional bits."""
        return (hashes % np.uint64(self.fan_out**self.hops << _BUCKET_SHIFT)).view(
            np.int64
        )

    def choose(
        self,
        texts: DataFrame,
        extract_entries: Callable[[pa.RecordBatch], np.ndarray],
        prefilter: Prefilter,
        selection_rule: SelectionRule,
    ) -> DataFrame:
        """Return the selected ``positions``, sorted ascending, per ``doc_id`` and ``version``.

        ``selection_rule`` receives all entries of a bucket and returns the selected ones.
        ``prefilter`` receives a subset of the entries before each hop, and returns those it selects
        immediately and those to forward.
        """

        def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                source = int(mix64(batch["doc_id"].to_numpy()[:1].view(np.uint64))[0])
                yield self._packets(
                    *prefilter(extract_entries(batch)), source, self.hops - 1
                )

        def run_hop(
            packets_df: DataFrame, filter_fn: Prefilter, hops_left: int
        ) -> DataFrame:
            def forward_packets(packets: pa.Table) -> pa.Table:
                selected, pending = filter_fn(_unpack(packets, False))
                selected = np.hstack([selected, _unpack(packets, True)])
                source = packets["target"][0].as_py()
                return pa.table(self._packets(selected, pending, source, hops_left))

            return packets_df.groupBy("target").applyInArrow(
                forward_packets, _PACKET_SCHEMA
            )

        def route_packets(packets_df: DataFrame) -> DataFrame:
            for hops_left in reversed(range(self.hops - 1)):
                packets_df = run_hop(packets_df, prefilter, hops_left)
            return packets_df

        def collect_positions(packets: pa.Table) -> pa.Table:
            selected = _unpack(packets, True)[:KEY]
            selected = selected[:, np.lexsort(selected[::-1])]
            rows = Ragged(
                selected[POSITION].astype(np.int32), run_bounds(*selected[:POSITION])
            )
            docs, versions = selected[:POSITION, rows.starts]
            return pa.table(
                {"doc_id": docs, "version": versions, "positions": rows.to_lists()}
            )

        # Prefiltering depends on slice boundaries, so sort to keep them stable across task retries.
        sorted_df = texts.sortWithinPartitions("doc_id", "text")
        by_key_df = route_packets(sorted_df.mapInArrow(emit_packets, _PACKET_SCHEMA))
        by_doc_df = route_packets(
            run_hop(
                by_key_df,
                lambda entries: (selection_rule(entries), entries[:, :0]),
                self.hops - 1,
            )
        )
        output_schema = "doc_id long, version long, positions array<int>"
        return by_doc_df.groupBy("target").applyInArrow(
            collect_positions, output_schema
        )

    def _packets(
        self, selected: np.ndarray, pending: np.ndarray, source: int, hops_left: int
    ) -> pa.RecordBatch:
        """Build the packets for one hop.

        Selected entries no longer need their key, so they are rekeyed by document.
        """
        selected[KEY], selected[DETAIL] = (
            self.keys(mix64(selected[DOC].astype(np.uint64))),
            0,
        )
        stride = self.fan_out**hops_left
        compressor = zstandard.ZstdCompressor(level=1)
        rows = []
        for entries, is_selected in ((selected, True), (pending, False)):
            targets = (
                entries[KEY] >> _BUCKET_SHIFT
            ) // stride * stride + source % stride
            sort_keys = targets.astype(np.min_scalar_type(targets.max(initial=0)))
            order = np.argsort(sort_keys, stable=True)
            targets, entries = targets[order], entries.take(order, axis=1)
            rows += [
                (
                    int(targets[start]),
                    is_selected,
                    _pack(entries[:, start:end], compressor),
                )
                for start, end in pairwise(run_bounds(targets))
            ]
        fields = {"target": pa.int64(), "is_chosen": pa.bool_(), "entries": pa.binary()}
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _pack(entries: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode document ids and versions, then split fields into byte planes and compress."""
    encoded = entries.copy()
    encoded[:POSITION, 1:] -= entries[:POSITION, :-1]
    planes = (
        encoded.view(np.uint8).reshape(_ENTRY_FIELD_COUNT, -1, 8).transpose(0, 2, 1)
    )
    return compressor.compress(planes.tobytes())


def _unpack(packets: pa.Table, is_selected: bool) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((_ENTRY_FIELD_COUNT, 0), np.int64)]
    for packet in packets["entries"].filter(
        packets["is_chosen"].to_numpy() == is_selected
    ):
        planes = np.frombuffer(decompressor.decompress(packet.as_py()), np.uint8)
        entries = (
            planes.reshape(_ENTRY_FIELD_COUNT, 8, -1)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[:, :, 0]
        )
        entries[:POSITION] = np.cumsum(entries[:POSITION], axis=1)
        chunks.append(entries)
    return np.hstack(chunks)
