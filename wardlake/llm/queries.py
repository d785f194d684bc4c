"""Predefined corpus queries: each runs one operator over a full table in a corpus directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from wardlake.llm import corpus, stages
from wardlake.llm.decontamination import find_leaks
from wardlake.llm.jaccard import Similarity, near_duplicate_components
from wardlake.llm.language import identify_languages, train_text_model
from wardlake.llm.pii import find_pii, train_tagger
from wardlake.llm.pii_patterns import KINDS
from wardlake.llm.pivot_search import quantize, top_inner_products
from wardlake.llm.ppm import score_documents
from wardlake.llm.quality import grade_documents, train_quality
from wardlake.llm.toxicity import score_toxicity
from wardlake.operators.layout import spread

JUNK, FLAWED, GOOD = 0, 1, 2


def sql_definition(name: str) -> str:
    """Load the reference DuckDB SQL for a query. Only queries expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under an order-4 PPM model trained on six sevenths of the corpus."""
    return score_documents(
        corpus.documents(spark, data_dir), held_out=corpus.in_fold(2, 7)
    )


def range_coded_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token ids and read back one row per document."""
    return stages.write_tokens(
        spark, corpus.table(spark, data_dir, "documents"), data_dir, out_dir
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 0.85 Jaccard similarity on four-word shingles."""
    return near_duplicate_components(
        corpus.documents(spark, data_dir), Similarity(4, 0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for mixing the sources with weights 5, 2, 1."""
    return stages.plan_source_mix(corpus.documents(spark, data_dir)).documents.drop(
        "key"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with every benchmark item it contains, verbatim or edited."""
    return find_leaks(
        corpus.documents(spark, data_dir), corpus.table(spark, data_dir, "benchmark")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every page's language, with a text model trained on the documents' labels."""
    model = train_text_model(corpus.documents(spark, data_dir))
    return identify_languages(spread(corpus.table(spark, data_dir, "pages")), model)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out of training."""
    model = stages.fit_toxicity_model(spark, data_dir)
    scored_df = score_toxicity(corpus.documents(spark, data_dir), model)
    held_out = corpus.in_fold(*stages.HELD_OUT_LABEL_FOLD).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", "gain", "window_gain"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as junk (0), well-formed but toxic (1) or good (2), and flag the good ones."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), FLAWED)
        .when((col("quality") == 1) & (col("toxic") == 0), GOOD)
    )
    docs = corpus.documents(spark, data_dir)
    ratings = stages.load_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    graded_df = grade_documents(docs, train_quality(docs, ratings), wanted_grade=GOOD)
    return graded_df.withColumn("held_out", corpus.in_fold(*stages.HELD_OUT_LABEL_FOLD))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII (emails, IP addresses, card and phone numbers) in every document.

    The counts and the digest cover only strict pattern matches; ``spans`` also includes the
    spans found by the tagger.
    """

    def format_spans(spans_col: str) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans_col, format_span), ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = corpus.documents(spark, data_dir)
    return find_pii(docs, train_tagger(docs)).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
