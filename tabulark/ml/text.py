"""Stages that convert raw ``text`` to weighted term vectors. All are row-wise and support streams.

The stages produce the ``clean_text``, ``tokens``, ``terms`` and ``features`` columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    get,
    posexplode_outer,
    sort_array,
)

from tabulark.functions.columns import literal_array
from tabulark.functions.text import (
    NEGATION_REWRITES,
    STOP_WORDS,
    clean_words,
    lemmas,
    long_words,
    ngram_range,
    words,
)
from tabulark.ml.stages import PersistableTransformer, chain_stages, declare_param

MIN_DOCUMENTS = 10


class TextCleaner(PersistableTransformer):
    """Normalizes ``text`` to lowercase words, expanding negations and removing stop words."""

    stop_words = declare_param("stop_words", "the words to drop")
    rewrites = declare_param(
        "rewrites", "literal (old, new) replacements, made first and in order"
    )
    urls_first = declare_param(
        "urls_first", "whether whole links go, rather than leaving their words"
    )

    def __init__(
        self,
        stop_words: Iterable[str] = STOP_WORDS,
        rewrites: Iterable[Sequence[str]] = NEGATION_REWRITES,
        urls_first: bool = False,
    ):
        super().__init__(
            stop_words=list(stop_words), rewrites=list(rewrites), urls_first=urls_first
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rules = map(
            self.getOrDefault, (self.stop_words, self.rewrites, self.urls_first)
        )
        return dataset.withColumn(
            "clean_text", array_join(clean_words("text", *rules), " ")
        )


class LemmaTokenizer(PersistableTransformer):
    """Splits ``clean_text`` into ``tokens`` and lemmatizes the words found in the lexicon."""

    lexicon = declare_param("lexicon", "the lemma of each listed word")

    def __init__(self, lexicon: Mapping[str, str] | None = None):
        super().__init__(lexicon=dict(lexicon or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lexicon = self.getOrDefault(self.lexicon)
        return dataset.withColumn("tokens", lemmas(words("clean_text"), lexicon))


class LongWordTokenizer(PersistableTransformer):
    """Splits ``clean_text`` into ``tokens`` of two or more letters."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("tokens", long_words(words("clean_text")))


class NGramExtractor(PersistableTransformer):
    """Extracts all n-grams of the given lengths from ``tokens`` into ``terms``."""

    lengths = declare_param("lengths", "the numbers of tokens in a term")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "terms", ngram_range("tokens", self.getOrDefault(self.lengths))
        )


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as features, in code point order, with their smoothed ``idf`` weights."""

    lengths: Sequence[int]
    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ngram_sizes: Sequence[int],
        max_terms: int,
        min_doc_freq: int = MIN_DOCUMENTS,
    ) -> Vocabulary:
        """Build a vocabulary from the ``max_terms`` most frequent n-grams in ``tokens``.

        A term must appear in at least ``min_doc_freq`` documents. Ties are broken by code point.
        """
        terms_df = documents.select(
            sort_array(ngram_range("tokens", ngram_sizes)).alias("terms")
        )
        exploded_df = terms_df.select(
            "terms", posexplode_outer("terms").alias("position", "term")
        )
        # Sorting makes duplicates adjacent, so one aggregation gives document and term frequency.
        is_first = ~get("terms", col("position") - 1).eqNullSafe(col("term"))
        top_terms_df = (
            exploded_df.groupBy("term")
            .agg(
                count_if(is_first).alias("n_documents"), count("*").alias("occurrences")
            )
            .filter(col("n_documents") >= max(min_doc_freq, 1))
            .orderBy(desc("occurrences"), "term")
            .limit(max_terms)
        )
        term_stats = sorted(top_terms_df.collect())
        n_docs = documents.count()
        idf = [math.log((1 + n_docs) / (1 + row.n_documents)) + 1 for row in term_stats]
        return cls(ngram_sizes, [row.term for row in term_stats], idf)

    def counter(self, output_col: str = "features") -> Transformer:
        """Return a transformer that converts ``tokens`` to a sparse vector of term counts."""
        # Vectors need at least one entry. The empty string is a safe placeholder: no term is empty.
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms or [""], "terms", output_col
        )
        return chain_stages(NGramExtractor(lengths=list(self.lengths)), vectorizer)

    def tfidf(self) -> Transformer:
        """Return a transformer that converts ``tokens`` to L2-normalized TF-IDF ``features``."""
        idf = Vectors.dense(self.idf or [1.0])
        return chain_stages(
            self.counter("counts"),
            ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        )

    def term_at(self, index: Column) -> Column:
        """Look up the term for a feature index."""
        return get(literal_array(self.terms, "string"), index)
