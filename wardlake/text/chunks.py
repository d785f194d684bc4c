"""Document chunking with stable chunk ids for search indexing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    sequence,
    transform,
    try_element_at,
    when,
)

from wardlake.functions.text import sentences, zero_pad
from wardlake.operators.joins import lookup_join, union_all
from wardlake.operators.merge import upsert_with_change_log
from wardlake.sources.scratch import materialize
from wardlake.sources.tables import AppendTable, SnapshotTable

SENTENCES_PER_CHUNK = 2
CHUNK_NUMBER_DIGITS = 2


def split_into_chunks(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    size: int = SENTENCES_PER_CHUNK,
) -> DataFrame:
    """Split documents into non-overlapping chunks of ``size`` sentences, without a shuffle.

    Each chunk is one row. ``text_column`` is replaced by ``chunk_no``, ``text`` and a ``chunk_id``
    like ``7-C01``; other columns are preserved. Documents with no sentences produce no rows.
    """

    def concat_sentences(start: Column) -> Column:
        return concat_ws(
            ". ", *(try_element_at("_sentences", start + n) for n in range(size))
        )

    other_columns = [column for column in documents.columns if column != text_column]
    sentence_count = F.size("_sentences")
    starts = when(sentence_count > 0, sequence(lit(1), sentence_count, lit(size)))
    chunk_no = col("_index") + 1
    chunk_id = concat(
        col(id_column).cast("string"),
        lit("-C"),
        zero_pad(chunk_no, CHUNK_NUMBER_DIGITS),
    )
    return (
        documents.select(*other_columns, sentences(text_column).alias("_sentences"))
        .select(
            *other_columns,
            posexplode(transform(starts, concat_sentences)).alias("_index", "_text"),
        )
        .select(
            chunk_id.alias("chunk_id"),
            *other_columns,
            chunk_no.alias("chunk_no"),
            concat("_text", lit(".")).alias("text"),
        )
    )


def policy_chunks(policies: DataFrame) -> DataFrame:
    """Deduplicate policies by document and publication date, then split them into chunks."""
    editions = policies.dropDuplicates(["document_id", "published_on"])
    chunks = split_into_chunks(editions, "document_id", "body")
    return chunks.select("chunk_id", "document_id", "title", "text", "source")


def load_policies(table: SnapshotTable, log: AppendTable, policies: DataFrame) -> None:
    """Upsert policy chunks, one load per publication date, oldest first.

    An edition older than one already applied to the same document is skipped, so stale text
    never overwrites newer text; new documents are loaded regardless of date. Nothing is deleted:
    a shortened policy keeps its old trailing chunks.
    """
    edition_key = ["document_id", "published_on"]
    # The change log also covers interrupted runs, but omits editions that changed no chunks.
    editions = SnapshotTable(table.location / "_editions")
    applied = [
        source.read().select(edition_key)
        for source in (editions, log)
        if source.exists()
    ]

    def get_latest_editions(dfs: list[DataFrame], date_alias: str) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy("document_id")
            .agg(F.max("published_on").alias(date_alias))
        )

    if applied:
        policies = lookup_join(
            policies, get_latest_editions(applied, "_applied"), ["document_id"]
        )
        policies = materialize(policies.filter("(published_on < _applied) IS NOT TRUE"))
    dates = sorted(
        row[0] for row in policies.select("published_on").distinct().collect()
    )
    for published_on in dates or [None]:
        load_date = lit(published_on).cast("date")
        chunks = policy_chunks(policies.filter(col("published_on") == load_date))
        upsert_with_change_log(
            table, log, chunks, ["chunk_id"], load_date.alias("published_on")
        )
    editions.replace(
        get_latest_editions([*applied, policies.select(edition_key)], "published_on")
    )
