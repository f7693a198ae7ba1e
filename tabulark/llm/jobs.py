"""Jobs that apply the text operators to the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tabulark.llm.decontamination import find_contamination
from tabulark.llm.html_text import extract_main_text
from tabulark.llm.licenses import scan_licenses
from tabulark.llm.packing import packing_manifest
from tabulark.llm.search import quantize, top_inner_products
from tabulark.llm.simhash import near_duplicate_groups
from tabulark.llm.substrings import find_repeats
from tabulark.llm.tables import read_corpus_table
from tabulark.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from tabulark.runtime import ensure_min_partitions

QUERY_STRIDE = 50
NEIGHBOURS = 5
QUANTIZATION_SCALE = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use all cores, even from one small file."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license notice in the documents, with its license, coverage and span."""
    return scan_licenses(read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return packing_manifest(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every web page and its character count."""
    extracted = extract_main_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passages of 50+ words duplicated from earlier documents and hash the remaining text."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), items)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the one-third holdout split, which must not be trained on."""
    return crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at the 0.7 threshold and toxic spans."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )
