"""Test separator detection against a sequential scan, and flat token files by round trip."""

import os
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabulark.llm.token_files import (
    SEPARATOR_ID,
    document_lengths,
    flat_file_writer,
    encode_token_bytes,
)
from tabulark.llm.tokenization import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text
from tests.support import to_tuples


def reference_lengths(name: str, ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for i, token_id in enumerate(ids):
        if token_id == 0:
            rows.append((name, len(rows), start, i - start, True))
            start = i + 1
    return rows + [(name, len(rows), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 1), (4, 8), (2, 10_000)])
def test_document_lengths_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    files = {
        "mixed ids.bin": np.random.default_rng(1)
        .choice([0, 1, 256, 7, 9], 400)
        .tolist(),
        "long.bin": [5] * 63 + [0] + [5] * 64,
        "copy.bin": [5] * 63 + [0] + [5] * 64,
        "separators.bin": [0] * 16,
        "open.bin": [3] * 20,
        "empty.bin": [],
        "crumb.bin": [],
    }
    for name, ids in files.items():
        trailing_byte = b"\0" if name in ("open.bin", "crumb.bin") else b""
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + trailing_byte
        )
    actual = to_tuples(
        document_lengths(spark, str(tmp_path), 0, id_bytes, block_tokens)
    )
    expected = [
        row for name, ids in files.items() for row in reference_lengths(name, ids)
    ]
    assert sorted(
        (Path(unquote(file)).name, *rest) for file, *rest in actual
    ) == sorted(expected)


def test_texts_round_trip_through_token_files(spark, tmp_path):
    texts = [
        *BLANK_TEXTS,
        "twice",
        "twice",
        "a <|endoftext|> é",
        generate_text(1, 30_000),
    ]
    encoded = documents(spark, enumerate(texts)).select(
        encode_token_bytes(spark, "text").alias("ids")
    )
    flat_file_writer(encoded).save(str(tmp_path / "tokens"))
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    decoded = []
    for file, _, start, count, _ in to_tuples(
        document_lengths(spark, str(tmp_path / "tokens"))
    ):
        ids = np.fromfile(file.removeprefix("file:"), "<u2")
        assert ids[start + count] == SEPARATOR_ID
        decoded.append(tokenizer.decode(ids[start : start + count].tolist()))
    assert sorted(decoded) == sorted(text or "" for text in texts)


def test_empty_directory(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path)).count() == 0
