"""Pipeline stages from raw documents to training tokens, with their production settings.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and the benchmark. All stages but the last preserve the input columns.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardlake.llm import corpus
from wardlake.llm.decontamination import drop_leaks
from wardlake.llm.jaccard import drop_near_duplicates
from wardlake.llm.mixing import Mix, mix_sources, assign_round_robin_weights
from wardlake.llm.token_files import read_token_store, write_token_store
from wardlake.llm.tokenizing import TextEncoder
from wardlake.llm.toxicity import ToxicityModel, drop_toxic, train_toxicity
from wardlake.operators.layout import spread
from wardlake.sources.scratch import resolve_output_folder

# (fold index, number of folds) of the labels held out from training for every classifier.
HELD_OUT_LABEL_FOLD = (0, 5)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.table(spark, data_dir, "labels").filter(
        ~corpus.in_fold(*HELD_OUT_LABEL_FOLD)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity(
        corpus.documents(spark, data_dir), load_training_labels(spark, data_dir)
    )


def plan_source_mix(docs: DataFrame) -> Mix:
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents.

    Null and empty texts are kept, as are non-toxic duplicate rows.
    """
    return drop_toxic(spread(docs), fit_toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each cluster at 0.8 Jaccard similarity on five-word shingles.

    Texts without words are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(spread(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark; keep all other rows."""
    return drop_leaks(spread(docs), corpus.table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the target source weights.

    Upsampled copies keep their ``doc_id``. Texts without words are dropped, and a null source is
    treated as a separate source.
    """
    return plan_source_mix(spread(docs)).resample(docs)


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as range-coded token ids under ``out_dir``, and read them back.

    Returns each stored row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. Duplicate rows
    are all written, and a null text is treated as empty. ``tokenizer_dir`` defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    store_path = (resolve_output_folder(spark, out_dir) / "tokens").uri
    write_token_store(
        docs, store_path, TextEncoder(tokenizer_path, wordwise=True), END_ID
    )
    tokens_df = read_token_store(spark, store_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
