"""Test encoding against `tokenizers`, planning against brute force, and packing by round trip."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulark.llm.bin_slack import find_best_fill, plan_windows, lay_out_windows
from tabulark.llm.jobs import packed_documents, read_documents
from tabulark.llm.packing import (
    assemble_sequences,
    chunk_documents,
    packing_manifest,
    pack_chunks,
    with_checksums,
)
from tabulark.llm.tokenization import DEFAULT_TOKENIZER_FILE, Encoder
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import to_tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'<é1你😀",
    "  ",
    "\n\n",
    "it",
    "'s",
    "<|endoftext|>",
]
histograms = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5)
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [library_ids(text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(read_tokenizer_definition("word_bpe_49k.json"))


@settings(deadline=None)
@given(histograms, st.integers(0, 60))
def test_best_fill_matches_brute_force_subset_sum(histogram, capacity):
    multisets = product(*[range(n + 1) for n in histogram.values()])
    sums = [np.dot(list(histogram), counts) for counts in multisets]
    selected = find_best_fill(histogram, capacity)
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@given(histograms, st.sampled_from([1, 10**12]))
def test_plan_assigns_each_chunk_once(histogram, scale):
    assigned = Counter()
    for pattern in plan_windows(
        {length: n * scale for length, n in histogram.items()}, 30
    ):
        assert sum(Counter(pattern.counts).elements()) <= 30
        assigned.update(
            {length: n * pattern.windows for length, n in pattern.counts.items()}
        )
    assert assigned == Counter({length: n * scale for length, n in histogram.items()})


@given(histograms, st.sampled_from([1, 10**9]), st.sampled_from([0, 0.1, 1]))
def test_padding_is_bounded_for_any_lengths(histogram, scale, max_padding):
    patterns = plan_windows({length: n * scale for length, n in histogram.items()}, 30)
    layout = lay_out_windows(patterns, 30, max_padding)
    total_capacity = sum(pattern.windows * stride for pattern, stride in layout)
    total_tokens = scale * sum(Counter(histogram).elements())
    assert len(layout) == len(patterns)
    assert 0 <= total_capacity - total_tokens < max_padding * total_capacity + 30


def check_and_count_sequence_tokens(
    chunks: list[tuple], texts: list[tuple], library_ids
) -> Counter:
    """Assert that every token is packed exactly once and return the token count per sequence."""
    ids = {doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in texts}
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, total, _, _ in sorted(chunks):
        assert (start, total) == (doc_lengths[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length].tobytes())
        doc_lengths[doc_id] += length
    for sequence, offset, length in sorted(
        (chunk[5], chunk[6], chunk[2]) for chunk in chunks
    ):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert doc_lengths == {doc_id: len(values) for doc_id, values in ids.items()}
    assert max(sequence_lengths.values()) <= 2048
    return sequence_lengths


def test_job_packs_each_token_once_with_low_padding(spark, medium_dir, library_ids):
    texts = to_tuples(read_documents(spark, medium_dir).select("doc_id", "text"))
    sequence_lengths = check_and_count_sequence_tokens(
        to_tuples(packed_documents(spark, medium_dir)), texts, library_ids
    )
    assert sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)


def test_splits_documents_just_over_half_capacity_to_fill_sequences(spark, library_ids):
    texts = [(n, " the" * (1030 + n % 3) + f" {n}") for n in range(40)] + [
        (40, None),
        (41, "a"),
    ]
    docs = documents(spark, texts)
    chunks = to_tuples(packing_manifest(docs))
    sequence_lengths = check_and_count_sequence_tokens(chunks, texts, library_ids)
    assert sorted(sequence_lengths) == list(range(-(-sequence_lengths.total() // 2048)))
    packed_df = with_checksums(pack_chunks(chunk_documents(docs)))
    assert sorted(to_tuples(packed_df.drop("ids"))) == sorted(chunks)


def test_duplicate_rows_are_each_chunked_once(spark):
    chunks = to_tuples(
        packing_manifest(documents(spark, [(1, " the" * 12)] * 9), capacity=24)
    )
    assert sum(chunk[2] for chunk in chunks) == 9 * 13
    assert len({chunk[5] for chunk in chunks}) == 5


def test_edge_case_rows_round_trip_through_sequences(spark, library_ids, as_at_scale):
    rows = [
        *enumerate([*BLANK_TEXTS, generate_text(1, 20_000), *["same text"] * 70]),
        (4, "same text"),
    ]
    chunks_df = chunk_documents(documents(spark, [*rows, (None, "x")]), capacity=24)
    packed_df = pack_chunks(chunks_df.withColumn("salt", chunks_df["start"]), 24)
    sequences = {}
    for sequence, content, token_count, offsets in to_tuples(
        assemble_sequences(packed_df, 24, pad_id=7)
    ):
        values = sequences[sequence] = np.frombuffer(content, "<u4").tolist()
        assert len(values) == (token_count if token_count.bit_count() == 1 else 24)
        assert set(values[token_count:]) <= {7} and offsets[0] == 0
    actual = defaultdict(list)
    for doc_id, _, length, _, _, _, sequence, offset in sorted(to_tuples(packed_df)):
        actual[doc_id] += sequences[sequence][offset : offset + length]
    assert actual == {
        i: [*library_ids(text), 1] * rows.count((i, text)) for i, text in rows
    }


def test_empty_input(spark):
    assert (
        assemble_sequences(pack_chunks(chunk_documents(documents(spark, [])))).count()
        == 0
    )
    assert packing_manifest(documents(spark, [])).count() == 0
