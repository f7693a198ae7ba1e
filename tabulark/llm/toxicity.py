"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, :func:`fit_toxicity`
derives weak token labels: it counts words and stems in toxic and clean documents, then tags the
strongly toxic ones (*cues*) where they occur in toxic documents. A document's score is a logistic
function of its summed token marginals, normalized by length. Very small marginals are excluded
from the sum because they would accumulate without bound in long texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    explode,
    lit,
    log,
    struct,
    substring,
    when,
    xxhash64,
)

from tabulark.functions.columns import ColumnOrName, column
from tabulark.llm.crf import TaggedChains, forward_backward, minimize, sigmoid
from tabulark.llm.execution import (
    apply_to_text,
    select_id_and_text,
    broadcast_object,
    materialize,
    split_text_batches,
)
from tabulark.llm.ragged import Ragged, merge_spans, concat_ranges
from tabulark.llm.words import fold, mix64, shingle_hashes, word_hashes, word_offsets
from tabulark.runtime import ensure_min_partitions

THRESHOLD = 0.7
MAX_DOCUMENTS = 40_000
MAX_SNIPPETS = 30_000
MAX_CUES = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)

_SNIPPET_TOKENS = 8
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_MIN_RATIO_TO_BEST_CUE = 0.05
_MIN_PROBABILITY = 0.02
_LENGTH_NORMALIZATION = 0.25
_TAGGER_PENALTY = 0.3
_SCORE_PENALTY = 0.05
_VERDICT_SCHEMA = """
    struct<score: double, n_tokens: long, expected_toxic_tokens: double,
    spans: array<struct<start: long, end: long, chance: double>>>"""


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts as vocabulary indices, with features for each vocabulary word."""

    words: Ragged
    features: pa.Array

    @classmethod
    def of_lists(cls, tokens: pa.Array) -> Tokens:
        """Build from token lists. Features are each word and its stems; a space marks its end."""
        dict_array = tokens.flatten().cast(pa.string()).dictionary_encode()
        full_words = pc.binary_join_element_wise(dict_array.dictionary, "", " ")
        stems = [
            pc.utf8_slice_codeunits(full_words, 0, length) for length in STEM_LENGTHS
        ]
        words = Ragged.of_lengths(
            dict_array.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )
        return cls(words, pa.concat_arrays([full_words, *stems]))

    @classmethod
    def of_folded(cls, texts: list[bytes]) -> Tokens:
        """Tokenize texts already normalized by :func:`tabulark.llm.words.fold`."""
        trimmed = pc.ascii_trim_whitespace(pa.array(texts, pa.string()))
        token_lists = pc.ascii_split_whitespace(trimmed)
        return cls.of_lists(
            pc.if_else(
                pc.equal(trimmed, ""), pa.scalar([], token_lists.type), token_lists
            )
        )

    def by_word(self, feature_values: np.ndarray) -> np.ndarray:
        """Reshape values aligned with ``features`` into one row per vocabulary word."""
        return feature_values.reshape(len(STEM_LENGTHS) + 1, -1).T

    def look_up(self, features: pa.Array, values: np.ndarray) -> np.ndarray:
        """Look up feature values in the :meth:`by_word` layout, using zero for unknown features."""
        indices = pc.index_in(self.features, features).fill_null(len(values)).to_numpy()
        return self.by_word(np.append(values, 0.0)[indices])


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters and the ``calibration`` weights that map marginals to a document score."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: tuple[float, ...] = (0.0, 0.0)
    background: float = 0.0

    def verdict(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return a struct of ``score``, ``n_tokens``, ``expected_toxic_tokens`` and ``spans``.

        A span is a run of tokens with toxicity probability above 0.5, given as zero-based code
        point offsets. Null texts and texts with no words get no spans and the baseline score.
        """
        get_model = broadcast_object(spark, self)
        return apply_to_text(
            lambda texts: get_model().judge(texts), _VERDICT_SCHEMA, text
        )

    def judge(self, texts: pa.Array) -> list[tuple]:
        """Compute the :meth:`verdict` fields for one batch of texts."""
        normalized = fold(texts)
        tokens = Tokens.of_folded(normalized)
        words = tokens.words
        emissions = tokens.look_up(self.features, self.weights).sum(axis=1) + self.bias
        posterior = forward_backward(
            emissions[words.values], words.positions() > 0, self.coupling
        )
        marginals = Ragged(posterior.marginals, words.bounds)
        above_cutoff = np.flatnonzero(marginals.values >= _MIN_PROBABILITY)
        expected_toxic = np.bincount(
            words.owners_of(above_cutoff), marginals.values[above_cutoff], len(words)
        )
        scores = sigmoid(
            _calibration_features(expected_toxic, words.lengths, self.background)
            @ self.calibration
        )

        spans = [[] for _ in normalized]
        for row in np.unique(words.owners_of(np.flatnonzero(marginals.values > 0.5))):
            toxic_indices, offsets = np.flatnonzero(marginals[row] > 0.5), word_offsets(
                normalized[row]
            )
            spans[row] = [
                (
                    offsets[start][0],
                    offsets[end - 1][1],
                    marginals[row][start:end].max(),
                )
                for start, end in zip(*merge_spans(toxic_indices, toxic_indices + 1))
            ]
        return list(
            zip(scores.tolist(), words.lengths.tolist(), expected_toxic.tolist(), spans)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the :meth:`ToxicityModel.verdict` fields for every row in one scan.

    Scores depend only on the text, so duplicate rows and rows with a null id are scored as usual.
    """
    prediction = model.verdict(docs.sparkSession, text_col).alias("verdict")
    return docs.select(column(id_col).alias("doc_id"), prediction).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.verdict(docs.sparkSession, text_col)["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = MAX_DOCUMENTS,
    max_snippets: int = MAX_SNIPPETS,
) -> ToxicityModel:
    """Train on a deterministic sample of at most ``max_documents`` rows of ``labels`` (1 or 0).

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Exact
    duplicates and most near-duplicates count once, so ordinary words in a heavily duplicated text
    are not mistaken for cues. With no labels, every text scores 0.5; with only one class, scores
    are biased toward that class.
    """
    sample = _sample_labelled_documents(
        docs, labels, id_col, text_col, label_col, max_documents
    )
    model = fit_tagger(_sample_tagged_snippets(sample, max_snippets), max_snippets)

    scored = sample.select(
        "doc_id", "toxic", model.verdict(docs.sparkSession, "text").alias("v")
    )
    rows = scored.select(
        "doc_id", "toxic", "v.expected_toxic_tokens", "v.n_tokens"
    ).toArrow()
    _, is_toxic, expected_toxic, n_tokens = (
        values.to_numpy() for values in rows.sort_by("doc_id").columns
    )
    background_rate = expected_toxic[~is_toxic].sum() / max(
        n_tokens[~is_toxic].sum(), 1
    )
    features = _calibration_features(expected_toxic, n_tokens, background_rate)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        penalty = _SCORE_PENALTY * weights @ weights / 2
        loss = (np.logaddexp(0, logits) - is_toxic * logits).sum() + penalty
        return loss, (sigmoid(logits) - is_toxic) @ features + _SCORE_PENALTY * weights

    calibration = tuple(minimize(loss_and_gradient, features.shape[1]))
    return replace(model, calibration=calibration, background=background_rate)


def fit_tagger(snippets: DataFrame, max_snippets: int = MAX_SNIPPETS) -> ToxicityModel:
    """Fit the CRF to at most ``max_snippets`` rows of ``tokens``, ``tags`` and ``weight``.

    The returned model detects spans, but scores every document 0.5 until it is calibrated.
    """
    sample = (
        snippets.orderBy(xxhash64("tokens", "tags"), "weight")
        .limit(max_snippets)
        .toArrow()
    )
    tokens = Tokens.of_lists(sample["tokens"].combine_chunks())
    encoded_features = tokens.features.dictionary_encode()
    chains = TaggedChains(
        features=tokens.by_word(encoded_features.indices.to_numpy()).astype(
            np.intp, order="C"
        ),
        words=tokens.words.values.astype(np.intp),
        follows=tokens.words.positions() > 0,
        tags=sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False),
        weights=np.repeat(sample["weight"].to_numpy(), tokens.words.lengths),
    )
    fitted = minimize(
        lambda params: chains.loss(params, _TAGGER_PENALTY),
        len(encoded_features.dictionary) + 2,
    )
    return ToxicityModel(encoded_features.dictionary, fitted[:-2], *fitted[-2:])


def _calibration_features(
    expected_toxic: np.ndarray, n_tokens: np.ndarray, background_rate: float
) -> np.ndarray:
    """Build the score features: an intercept and log1p of the length-normalized toxic token count.

    Length only scales the count and is not a feature on its own. Ambiguous words give even clean
    text a ``background_rate`` of toxic tokens, so a very long text must reach a multiple of that
    rate to score as toxic.
    """
    normalized = expected_toxic / (
        (1 + n_tokens / 100) ** _LENGTH_NORMALIZATION + 2 * background_rate * n_tokens
    )
    return np.column_stack([np.ones(len(n_tokens)), np.log1p(normalized)])


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_documents: int,
) -> DataFrame:
    """Sample rows of ``doc_id``, ``text`` and ``toxic``, deduplicated by MinHash and label."""

    def max_shingle_hashes(texts: pa.Array) -> np.ndarray:
        shingles = shingle_hashes(word_hashes(fold(texts)), _SNIPPET_TOKENS)
        return np.array(
            [shingles[row].max(initial=0) for row in range(len(texts))]
        ).view(np.int64)

    doc_labels = labels.select(
        column(id_col).cast("long"), column(label_col).cast("int") == 1
    )
    doc_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    sampled_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = select_id_and_text(docs, id_col, text_col).join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed = labelled.withColumn(
        "family", apply_to_text(max_shingle_hashes, "long", "text")
    )
    deduplicated = hashed.groupBy("family", "toxic").agg(
        F.min(struct("doc_id", "text")).alias("doc")
    )
    return ensure_min_partitions(
        materialize("labelled", deduplicated.select("doc.*", "toxic"))
    )


def _word_counts(sample: DataFrame) -> DataFrame:
    """Return each word's ``toxic`` and ``clean`` document frequency and total count, ``uses``."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            toxic_doc_freq, clean_doc_freq, term_freq = Counter(), Counter(), Counter()
            for text, is_toxic in zip(fold(batch["text"]), batch["toxic"].to_pylist()):
                term_freq.update(words := text.split())
                (toxic_doc_freq if is_toxic else clean_doc_freq).update(set(words))
            counts = [
                [freq.get(word, 0) for word in term_freq]
                for freq in (toxic_doc_freq, clean_doc_freq, term_freq)
            ]
            yield pa.record_batch(
                [pa.array(list(term_freq), pa.string()), *np.array(counts, np.int64)],
                ["word", "toxic", "clean", "uses"],
            )

    partial_counts = sample.mapInArrow(
        count_words, "word string, toxic long, clean long, uses long"
    )
    return materialize(
        "word_counts",
        partial_counts.groupBy("word").sum().toDF(*partial_counts.columns),
    )


def _select_cues(word_counts: DataFrame, base_rate: float) -> pa.Table:
    """Select predominantly toxic features, ranked by log-likelihood ratio against ``base_rate``."""
    full_word = concat("word", lit(" "))
    features = array(
        full_word, *[substring(full_word, 1, length) for length in STEM_LENGTHS]
    )
    exploded = word_counts.withColumn("word", explode(array_distinct(features)))
    feature_counts = (
        exploded.groupBy("word").sum().toDF("feature", "toxic", "clean", "uses")
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_term = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    return (
        feature_counts.withColumn(
            "evidence", toxic * log(toxic_rate / base_rate) + clean_term
        )
        .filter(
            (toxic_rate >= (1 + base_rate) / 2)
            & (col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(desc("evidence"), "feature")
        .limit(MAX_CUES)
        .toArrow()
    )


def _sample_tagged_snippets(sample: DataFrame, max_snippets: int) -> DataFrame:
    """Sample tagged snippets, stratified by cue presence and weighted by inverse sampling rate."""
    word_counts = _word_counts(sample)
    toxic_total, clean_total, n_tokens = (
        total or 0 for total in word_counts.groupBy().sum().first()
    )
    cues = _select_cues(
        word_counts, (toxic_total + 1) / (toxic_total + clean_total + 2)
    )
    features = cues["feature"].combine_chunks()
    cue_scores = cues["evidence"].to_numpy()
    strides = [
        max(1, math.ceil(2.2 * n_snippets / max_snippets))
        for n_snippets in (n_tokens / _SNIPPET_TOKENS, cues["uses"].to_numpy().sum())
    ]

    def extract_snippets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = Tokens.of_folded(fold(batch["text"]))
            row_indices = tokens.words.owners()
            positions = tokens.words.positions()
            token_scores = tokens.look_up(features, cue_scores).max(axis=1)[
                tokens.words.values
            ]
            max_scores = np.zeros(len(batch))
            np.maximum.at(max_scores, row_indices, token_scores)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_indices]
            tags = is_toxic & (
                token_scores > _MIN_RATIO_TO_BEST_CUE * max_scores[row_indices]
            )

            starts = np.flatnonzero(positions % _SNIPPET_TOKENS == 0)
            lengths = np.diff(starts, append=len(positions))
            stride = np.where(
                np.maximum.reduceat(token_scores, starts) > 0, strides[1], strides[0]
            )
            seeds = mix64(batch["doc_id"].to_numpy().view(np.uint64))[
                row_indices[starts]
            ]
            sampling_hashes = mix64(seeds + positions[starts].view(np.uint64)).view(
                np.int64
            )
            is_sampled = sampling_hashes % stride == 0
            starts = starts[is_sampled]
            lengths = lengths[is_sampled]
            token_indices = Ragged.of_lengths(concat_ranges(starts, lengths), lengths)
            offsets = pa.array(token_indices.bounds, pa.int32())
            token_strings = pc.ascii_rtrim(
                tokens.features.take(tokens.words.values[token_indices.values]), " "
            )
            yield pa.record_batch(
                {
                    "tokens": pa.ListArray.from_arrays(offsets, token_strings),
                    "tags": pa.ListArray.from_arrays(
                        offsets, tags[token_indices.values]
                    ),
                    "weight": stride[is_sampled].astype(float),
                }
            )

    return sample.mapInArrow(
        extract_snippets, "tokens array<string>, tags array<boolean>, weight double"
    )
