"""Bronze layer: unmodified raw records that have the required IDs and an event timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlake.feeds import ADT, COMPLAINTS, HAS_REQUIRED_FIELDS, TRIAGE, VITALS, Feed
from wardlake.operators.expectations import Rules

# One validation rule per bronze table. Dropped rows are counted under the rule name.
ID_RULES: dict[Feed, Rules] = {
    TRIAGE: {"triage_has_ids": HAS_REQUIRED_FIELDS},
    VITALS: {"vitals_has_ids": HAS_REQUIRED_FIELDS},
    ADT: {"adt_has_ids": HAS_REQUIRED_FIELDS},
    COMPLAINTS: {"complaint_has_ids": HAS_REQUIRED_FIELDS},
}


def filter_required_fields(records: DataFrame) -> DataFrame:
    """Keep records with a non-null event ID, patient ID and event timestamp."""
    return records.filter(HAS_REQUIRED_FIELDS)
