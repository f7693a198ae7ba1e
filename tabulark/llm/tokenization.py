"""Document tokenization using a byte-level BPE file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabulark.llm.execution import broadcast_object
from tabulark.llm.ragged import Ragged
from tabulark.llm.words import to_utf8_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 130
_CHUNKS_PER_SEQUENCE = 200
_CHUNKS_PER_CALL = 20_000
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def broadcast_encoder(
    spark: SparkSession, path: str | None = None, special_as_text: bool = False
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    If ``special_as_text`` is set, special token strings in a document are encoded as plain text.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return broadcast_object(
        spark, Encoder(file.read_text(encoding="utf-8"), special_as_text)
    )


class Encoder:
    """Caching encoder that matches ``tokenizers`` output but tokenizes each distinct word once.

    Byte-level BPE never merges across pre-tokenizer boundaries. Texts are split at a subset of
    those boundaries, and each chunk's token ids are stored in a size-limited cache.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        spec = json.loads(definition)
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        if (
            spec.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or not set(ByteLevel.alphabet()) <= set(spec["model"]["vocab"])
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(set(token["content"]) & set(" \n.,") for token in added_tokens)
        ):
            raise ValueError(
                "The tokenizer must be a plain byte-level BPE without a normalizer."
            )
        self._definition = definition
        self._special_as_text = special_as_text
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(t["content"].encode()[0] for t in added_tokens),
            ]
        ] = False
        sizes = {
            token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
        }
        sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._tokenizer: Tokenizer | None = None
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids as uint32 values, without adding special tokens."""
        utf8_texts = to_utf8_bytes(texts)
        text_bytes = Ragged.of_lengths(
            np.frombuffer(b"".join(utf8_texts), np.uint8), [*map(len, utf8_texts)]
        )
        offsets = self._cuts(text_bytes)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes.values)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        dict_array = chunks.dictionary_encode()
        ids = self._ids(dict_array.dictionary.to_numpy(False).tolist()).take(
            dict_array.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(offsets, text_bytes.bounds)]
        )

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        """Return the byte offsets at which to split the texts into chunks.

        Splits fall at text boundaries, before the last space or newline preceding a word, and
        between a lowercase ASCII letter and a period or comma.
        """
        before = text_bytes.values[:-1]
        after = text_bytes.values[1:]
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        spaces = np.flatnonzero((before == ord(" ")) | (before == ord("\n")))
        is_boundary[spaces] = self._opens_word[after[spaces]]
        punctuation = np.flatnonzero((after == ord(".")) | (after == ord(",")))
        is_boundary[punctuation + 1] = (before[punctuation] >= ord("a")) & (
            before[punctuation] <= ord("z")
        )
        is_boundary[text_bytes.bounds[1:] - 1] = False
        is_boundary[text_bytes.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, chunks: list[bytes]) -> Ragged:
        packed = list(map(self._cache.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            for index, ids in zip(
                indices, self._tokenize([chunks[i] for i in indices])
            ):
                packed[index] = ids
                if self._cache_bytes < _CACHE_BYTES:
                    self._cache[chunks[index]] = ids
                    self._cache_bytes += (
                        len(chunks[index]) + len(ids) + _BYTES_PER_ENTRY
                    )
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        return Ragged.of_lengths(np.frombuffer(b"".join(packed), "<u4"), sizes // 4)

    def _tokenize(self, chunks: list[bytes]) -> list[bytes]:
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._special_as_text
            self._tokenizer.no_padding()
            self._tokenizer.no_truncation()
        sequences = list(batched(map(bytes.decode, chunks), _CHUNKS_PER_SEQUENCE))
        encodings = self._tokenizer.encode_batch_fast(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        chunk_ends = np.cumsum([0, *map(len, chunks)])
        bounds = 4 * np.searchsorted(
            np.cumsum(self._token_bytes[ids]), chunk_ends, "right"
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(bounds.tolist())]
