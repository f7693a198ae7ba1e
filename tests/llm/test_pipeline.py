"""Test the corpus pipeline on synthetic documents. The toxic terms are invented for the test."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tabulark.llm.execution import materialize
from tabulark.runtime import literal_table
from tests.llm.corpus import documents, generate_text
from tests.support import to_tuples

PASSAGE = generate_text(900, 60)
QUESTION = generate_text(901, 30)
CLEAN_DOCS = {n: generate_text(n, 80, 400) for n in range(100)}
CLEAN_DOCS |= {100: f"{generate_text(100, 300)} {PASSAGE}", 101: None}
TOXIC_DOCS = {
    n: f"{generate_text(n, 70, 400)} grobnak w1 muckwit w2 grobnak"
    for n in range(200, 220)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2].upper(),
    302: "",
    None: generate_text(303, 40, 400),
}
REPEATED_PASSAGE_DOCS = {400: f"{PASSAGE}\n{generate_text(400, 30_000, 400)}"}
CONTAMINATED_DOCS = {500: f"{generate_text(500, 200, 400)} {QUESTION}"}


def write_corpus(spark, data_dir, rows) -> str:
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": literal_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": literal_table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rows = [
        *(
            CLEAN_DOCS
            | TOXIC_DOCS
            | DUPLICATE_DOCS
            | REPEATED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    trimmed_docs = {400: generate_text(400, 30_000, 400)}
    remaining_by_stage = [
        DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        trimmed_docs | CONTAMINATED_DOCS,
        trimmed_docs,
    ]
    for (name, stage), remaining_docs in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        input_docs = docs
        docs = materialize(name, stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert (
            dict(to_tuples(docs.select("doc_id", "text")))
            == CLEAN_DOCS | remaining_docs
        )
    assert docs.filter("n_chars <=> length(text)").count() == len(
        CLEAN_DOCS | trimmed_docs
    )

    token_counts_df = (
        corpus_pipeline.pack(spark, docs, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    fully_packed_ids = [
        doc_id
        for doc_id, doc_tokens, packed_tokens in to_tuples(token_counts_df)
        if doc_tokens == packed_tokens
    ]
    assert sorted(fully_packed_ids) == sorted(CLEAN_DOCS | trimmed_docs)


@pytest.mark.parametrize("rows", [[], [(7, None)]])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert to_tuples(packed_df.select("doc_id", "length")) == [
        (doc_id, 1) for doc_id, _ in rows
    ]
