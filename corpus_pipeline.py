"""Pipeline that converts a table of raw documents into range-coded training tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import corpus, stages
from wardlake.sources.scratch import resolve_output_folder

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("mixing", stages.mix_to_weights),
    ("token_output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token store index.

    Each stage's output is written as Parquet to a directory named after the stage, then read back
    as the next stage's input. The token store is written to a sibling ``tokens`` directory. If
    ``out_dir`` is omitted, all output goes to a scratch directory kept until the application exits.
    """
    output_root = resolve_output_folder(spark, out_dir)
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"out_dir": output_root.uri} if stage is stages.write_tokens else {}
        )
        result = stage(spark, docs, sf_dir, **stage_kwargs)
        path = (output_root / name).uri
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
