"""Definitions, schemas and shared constants for the four event feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Encounter IDs are not unique across patients, so an encounter needs a composite key.
ENCOUNTER_KEY = ["patient_id", "encounter_id"]
# Sort keys for event-time order and arrival order.
EVENT_ORDER = ["event_ts", "event_id"]
ARRIVAL_ORDER = ["landed_at", "record_id"]

# Required to identify a record and order it by event time.
REQUIRED_FIELDS = ("event_id", "patient_id", "event_ts")
HAS_REQUIRED_FIELDS = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)

# Admission, transfer and discharge (ADT) event types, in lifecycle order.
ADMIT = "A01_ADMIT"
TRANSFER = "A02_TRANSFER"
DISCHARGE = "A03_DISCHARGE"
ADT_EVENT_TYPES = (ADMIT, TRANSFER, DISCHARGE)

# Inclusive bounds. Acuity ranges from 1 (most severe) to 5 (least severe).
ACUITY_RANGE = (1, 5)
AGE_RANGE = (0, 120)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


INGESTION_METADATA_SCHEMA = build_schema(record_id=LONG, landed_at=TIMESTAMP)


@dataclass(frozen=True, eq=False)
class Feed:
    """An event feed, defined by its name, input table and schema."""

    name: str
    input_table: str
    schema: StructType = field(repr=False)

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def payload(self) -> list[str]:
        """The feed-specific field names, excluding the common event envelope."""
        envelope_fields = _build_event_schema().fieldNames()
        return [name for name in self.fields if name not in envelope_fields]

    @property
    def stamped_schema(self) -> StructType:
        """The feed schema, prefixed with the ingestion metadata that defines arrival order."""
        return StructType([*INGESTION_METADATA_SCHEMA, *self.schema])


def _build_event_schema(**payload_types: DataType) -> StructType:
    return build_schema(
        event_id=STRING,
        patient_id=STRING,
        encounter_id=STRING,
        event_ts=TIMESTAMP,
        **payload_types,
        source=STRING,
    )


TRIAGE = Feed(
    "triage",
    "triage_feed",
    _build_event_schema(
        arrival_mode=STRING,
        arrival_hour=INT,
        arrival_day=STRING,
        age=INT,
        sex=STRING,
        systolic_bp=INT,
        diastolic_bp=INT,
        heart_rate=INT,
        respiratory_rate=INT,
        temperature_c=DOUBLE,
        spo2=INT,
        gcs_total=INT,
        pain_score=INT,
        num_prior_visits=INT,
        triage_acuity=INT,
    ),
)
VITALS = Feed(
    "vitals",
    "vitals_feed",
    _build_event_schema(
        heart_rate=INT,
        spo2=INT,
        systolic_bp=INT,
        diastolic_bp=INT,
        temperature_c=DOUBLE,
        respiratory_rate=INT,
        fall_detected=BOOLEAN,
    ),
)
ADT = Feed(
    "adt",
    "adt_feed",
    _build_event_schema(
        event_type=STRING, department=STRING, bed_id=STRING, operation=STRING
    ),
)
COMPLAINTS = Feed(
    "chief_complaints",
    "complaint_feed",
    _build_event_schema(chief_complaint_raw=STRING),
)

FEEDS = (TRIAGE, VITALS, ADT, COMPLAINTS)
