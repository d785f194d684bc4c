"""Ingestion of landed files into append-only bronze tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from wardlake.feeds import VITALS, Feed
from wardlake.layers.bronze import ID_RULES
from wardlake.operators.expectations import RuleFailureCounter, Rules, filter_valid_rows
from wardlake.sources import partner_json
from wardlake.sources.drop_folder import (
    LINE_POSITION_COLUMNS,
    DropFolder,
    number_lines,
    parse_vitals_records,
)
from wardlake.sources.files import Location
from wardlake.sources.landing import LandingArea
from wardlake.sources.scratch import materialized
from wardlake.sources.tables import AppendTable
from wardlake.streaming.dedup import SilverWriter
from wardlake.streaming.job import StreamJob

log = logging.getLogger(__name__)


def _append_valid_records(
    table: AppendTable, rules: Rules, records: DataFrame, batch: int
) -> DataFrame:
    counter = RuleFailureCounter(rules)
    table.append(
        filter_valid_rows(counter.watch(records), rules).drop("_readable"),
        batch,
        counter.counts,
    )
    log.info(
        "%s, checked and dropped: %s", table.folder(batch).uri, table.summary(batch)
    )
    return table.read_writes([batch])


def append_bronze(
    feed: Feed, table: AppendTable, records: DataFrame, batch: int
) -> DataFrame:
    """Append and return the records that pass the id rules, recording how many were dropped.

    Records without a ``record_id`` from the source are assigned one in line order.
    """
    record_id = coalesce("record_id", monotonically_increasing_id())
    return _append_valid_records(
        table, ID_RULES[feed], records.withColumn("record_id", record_id), batch
    )


def bronze_job(landing: LandingArea, feed: Feed, table: AppendTable) -> StreamJob:
    """Ingest each of the feed's landed files into ``table`` exactly once."""
    return StreamJob(landing.stream(feed), partial(append_bronze, feed, table), table)


def partner_job(inbox: Location, feed: Feed, table: AppendTable) -> StreamJob:
    """Ingest each partner file into ``table`` exactly once, counting dropped lines."""
    events = partner_json.parse_events(partner_json.stream_lines(inbox), feed)
    return StreamJob(
        events, partial(_append_valid_records, table, partner_json.LINE_RULES), table
    )


def drop_folder_job(
    folder: DropFolder, bronze: AppendTable, silver: AppendTable
) -> StreamJob:
    """Ingest new JSON and CSV files from a drop folder into the bronze and silver vitals tables.

    Bronze summaries count malformed lines and records missing ids or a timestamp. Duplicates
    within a batch are resolved by keeping the first by file and line. No lateness cutoff applies.
    """
    writer = SilverWriter(VITALS, silver, place=LINE_POSITION_COLUMNS)
    source_file = concat(lit(f"{folder.root.absolute_uri()}/"), "file_path")
    lineage = {"_ingest_ts": current_timestamp(), "_source_file": source_file}

    def apply_batch(lines: DataFrame, batch: int) -> None:
        with materialized(
            lines.withColumn("position", monotonically_increasing_id())
        ) as staged:
            records = parse_vitals_records(number_lines(staged)).withColumns(lineage)
            bronze_records = _append_valid_records(
                bronze, partner_json.LINE_RULES, records, batch
            )
        writer.append(bronze_records, batch)

    return StreamJob(folder.stream(), apply_batch, silver)
