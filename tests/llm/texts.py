"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
import zlib
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df, get_physical_plan
from wardlake.llm.queries import sql_definition
from wardlake.session import session_setting

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "score",
    "held_out",
    "label",
    "words",
    "spans",
    "_row",
    "group",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def prose(
    random: Random, words: int, syllables: str = "ka to mi re su no ba li"
) -> str:
    syllable_choices = syllables.split()
    return " ".join(
        "".join(random.choices(syllable_choices, k=random.randint(1, 3)))
        for _ in range(words)
    )


def edited(random: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in random.sample(range(len(words)), min(num_edits, len(words))):
        words[i] = f"edit{random.randrange(1000)}"
    return " ".join(words)


def make_edge_case_rows(
    first_id: int = 9000, longest: int = 20_000
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, very long and non-ASCII texts, with duplicate and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "ÉCOLE École école Ünï 東京 😀 a\x00b \x1c",
        "q" * 5000,
        prose(Random(99), longest),
        "said Twice over and over again",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], "one id, another text"),
        (None, "a text without an id"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text``, ``extra_schema`` and conflicting columns."""
    docs_df = make_df(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    ).repartition(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def by_text(row: tuple) -> str:
    """Return a null-safe sort key for a row."""
    return repr(tuple(row))


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql_definition(query_name)))


def count_text_shuffles(df: DataFrame) -> int:
    """Count shuffles of the first table in the physical plan, with automatic broadcast joins disabled."""
    with session_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1):
        return (
            get_physical_plan(df.select("*"))
            .split("Scan")[0]
            .count("Exchange hashpartitioning")
        )
