"""Generate input tables of edge-case values. All data is synthetic.

Values are sampled from short lists so that duplicates, ties and boundary values occur frequently.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake.feeds import ADT_EVENT_TYPES, FEEDS, Feed
from wardlake.sources.dataset import INPUT_SCHEMAS

INT_MAX = 2**31 - 1
RUN_IDS = ["1", "1-r2", "12", "a.b", "%", "", "unused"]
PATIENTS = [None, "", "P", "PUNKNOWN", "p1-1", "Paxb-1", "P-1", "Pé😀", "Pé\uffee"] + [
    f"P{run_id}-{number}" for run_id in RUN_IDS[:5] for number in range(12)
]
DEPARTMENTS = ["Emergency"] * 3 + [
    "ICU",
    "ICU",
    "icu",
    "Emergency ",
    "Unknown",
    "",
    None,
]
BEDS = ["ED-001", "ED-002", "ED-003", "ICU-001", "A-B-001"] * 3 + [
    *(
        None,
        "",
        "ED",
        "ED-",
        "ED-1",
        "ED-0001",
        "ED-000",
        "ED-999",
        "ED-+01",
        "ED-001\n",
        "ed-001",
    ),
    *("ED-" + "9" * 30, "ED-٠٠١", "BIG-1000", "NONE-001"),
]
TEXTS = [
    *(
        None,
        "",
        "   ",
        "\t",
        "\u00a0",
        "Chest PAIN",
        " chest pain ",
        "fall\nthen cough",
    ),
    *(
        "waterfall",
        "SEVERE head-ache, mild cough cough",
        "FIÈVRE",
        "cough2chest",
        "めまい",
        '"\\',
    ),
]
BODIES = [
    *(None, "", " . .\u00a0.", "One", "One. Two.", "One. Two. Three"),
    *("Dose 2.5 mg.\n\tNext\u2003.", "One.. Changed\r\n. \u3000Three\u0085"),
    ". ".join(f"s{number}" for number in range(205)),
]
FIELD_VALUES = {
    "encounter_id": ["E1"] * 6 + ["E2", "E2", "", None],
    "source": ["ward", "Ward", "", None],
    "arrival_mode": ["Walk-in", "Ambulance", "ambulance", "", None, "😀", "\uffee"],
    "arrival_hour": [0, 11, 23, None],
    "arrival_day": ["Monday", "Friday", None],
    "age": [0, 120, 35, 36, 70] * 3 + [-1, 121, None],
    "sex": [None],
    "systolic_bp": [120, 140, 85, 84, 0, -5, INT_MAX, None],
    "diastolic_bp": [80, 60, -INT_MAX, None],
    "heart_rate": [70, 80, 90, 44, 45, 130, 131, None],
    "respiratory_rate": [None],
    "temperature_c": [36.6, 37.0, 39.5, 39.500001, -0.0, 1e-7, math.nan, None],
    "spo2": [99, 97, 90, 89, None],
    "gcs_total": [15],
    "pain_score": [0, 5, 10, None],
    "num_prior_visits": [0, 1, None],
    "triage_acuity": [1, 2, 3, 4, 5] * 3 + [0, 6, None],
    "fall_detected": [False] * 4 + [True, None],
    "event_type": [*ADT_EVENT_TYPES * 4, "a01_admit", "A08_UPDATE", None],
    "department": DEPARTMENTS,
    "bed_id": BEDS,
    "operation": ["UPSERT", None],
    "chief_complaint_raw": TEXTS,
}
JSON_VALUES = {
    "event_id": ["v1", "v2", "v3", 7, None],
    "patient_id": ["P1", "Pé\n", True, "{not nested}", {"nested": 1}],
    "encounter_id": ["E1", None, [1]],
    "event_ts": ["2026-03-05T10:00:00Z", "2026-03-05T10:00:00.000123-05:30"] * 3
    + ["2026-03-05T10:00:00", "2026-02-30T10:00:00Z", 1772704800, "soon"],
    "heart_rate": [72, "72", 72.5, 2**31, None],
    "temperature_c": [37, 37.5, "NaN", "high"],
    "fall_detected": [True, False, "true", 1],
    "Heart_Rate": [1],
    "device": [{"event_id": "inner"}],
}
CSV_HEADERS = [
    "Patient Number,Recorded At,HR,Heart Rate (bpm),Body Temperature,Fall Detection",
    '"notes, free",SpO2 Level (%), sbp ,DBP,"patient_id",event_ts',
    "",
]
CSV_CELLS = [
    *(
        "",
        " ",
        "72",
        " +072 ",
        "-3",
        "2147483648",
        "36.6",
        "36.",
        ".5",
        "1e2",
        '"36,6"',
    ),
    *("YES", "0", '"say ""hi"", ok"', ' " 81 " '),
    *("2026-03-05T10:00:00+02:00", "2026-03-05T10:00:00", "n/a"),
]


def _random_timestamp(random: Random, base_ts: datetime) -> datetime:
    hours = random.choice([0, 0, -1, -2, -6, -24, -24, -25, -48, -72])
    micros = random.choice([0, 0, 0, 1, -1, -30_000_000])
    return base_ts + timedelta(hours=hours, microseconds=micros)


def _random_record(
    random: Random, feed: Feed, record_id: int, event_number: int
) -> dict:
    day = datetime(2026, 3, random.choice([9, 12, 13, 15, 16]), tzinfo=UTC)
    envelope = {
        "record_id": record_id,
        "landed_at": day + timedelta(hours=random.choice([0, 2])),
        "event_id": random.choice(
            [f"e{event_number}"] * 20 + [None, "", "😀", "\uffee"]
        ),
        "patient_id": random.choice([random.choice(PATIENTS)] * 3 + ["PUNKNOWN"]),
        "event_ts": random.choice(
            [_random_timestamp(random, day + timedelta(hours=6))] * 30 + [None]
        ),
    }
    payload_fields = [field for field in feed.fields if field not in envelope]
    return envelope | {
        field: random.choice(FIELD_VALUES[field]) for field in payload_fields
    }


def _feed(random: Random, feed: Feed, rows: int) -> list[dict]:
    record_ids = random.sample(range(-rows, rows), rows)
    return [
        _random_record(random, feed, record_id, random.randrange(rows))
        for record_id in record_ids
    ]


def _random_json_line(random: Random) -> str:
    fields = [name for name in JSON_VALUES if random.random() < 0.95]
    random.shuffle(fields)
    line = json.dumps({name: random.choice(JSON_VALUES[name]) for name in fields})
    malformed_lines = [
        line[:-1],
        f"[{line}]",
        f"{line} x",
        line * 2,
        line.replace('"', "'"),
        "",
        "null",
    ]
    return random.choice([line, f"  {line} "] * 8 + malformed_lines)


def _random_landing_lines(random: Random, rows: int) -> list[dict]:
    files = {
        f"events/vitals/{name}": [_random_json_line(random) for _ in range(rows // 8)]
        for name in ("a.json", "nested/a.json", "_odd name=é%41.json", "007")
    }
    files["events/triage/a.json"] = [
        _random_json_line(random) for _ in range(rows // 50)
    ]
    for number, header in enumerate(CSV_HEADERS if rows else []):
        lines = [
            random.choices(CSV_CELLS, k=random.randrange(9)) for _ in range(rows // 4)
        ]
        files[f"uploads/monitoring/{number}.csv"] = [header, *map(",".join, lines)]
    numbered_lines = [
        (path, *line) for path, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [
        {"line_id": line_id, "file_path": path, "line_no": line_no, "line_text": text}
        for line_id, (path, line_no, text) in enumerate(numbered_lines)
    ]


def _manifest(random: Random, run_id: str) -> dict:
    row_counts = {feed.name: random.choice([3] * 8 + [4, 2, None]) for feed in FEEDS}
    return {
        "run_id": run_id,
        "generated_at_utc": _random_timestamp(
            random, datetime(2026, 3, 16, tzinfo=UTC)
        ),
        "num_patients": random.choice([3] * 6 + [-1, None]),
        "row_counts": random.choice(
            [row_counts] * 5 + [dict.fromkeys(row_counts), None]
        ),
    }


def _random_job_run(random: Random, run_id: str) -> dict:
    started_at = _random_timestamp(
        random, datetime(2026, 3, random.choice([3, 10, 17]), tzinfo=UTC)
    )
    return {
        "run_id": run_id,
        "site_id": random.choice([1, 1, 1, 2, random.randrange(30)]),
        "started_at": started_at,
        "ended_at": random.choice([started_at + timedelta(seconds=90.5)] * 3 + [None]),
        "result_state": random.choice(
            ["SUCCESS", "SUCCESS", "success", "FAILED", None]
        ),
        "expected_patients": random.choice([3] * 6 + [4, None]),
    }


def _random_bed_request(random: Random, request_id: int) -> dict:
    start = datetime(2026, 3, 17, tzinfo=UTC) + timedelta(hours=random.randrange(48))
    end = start + timedelta(hours=random.choice([-1, 0, 1, 1, 2, 3, 8]))
    return {
        "request_id": request_id,
        "site_id": random.choice([1, 1, 1, 2, 9]),
        "department": random.choice(DEPARTMENTS),
        "start_ts": random.choice([start] * 20 + [None]),
        "end_ts": random.choice([end] * 20 + [None]),
    }


def _random_prediction(random: Random) -> dict:
    version = random.choice([1, 2, 3])
    return {
        "patient_id": random.choice(PATIENTS),
        "encounter_id": random.choice(FIELD_VALUES["encounter_id"]),
        "predicted_triage_acuity": random.choice(FIELD_VALUES["triage_acuity"]),
        "model_version": version,
        "scored_at": _random_timestamp(random, datetime(2026, 3, 11, tzinfo=UTC)),
    }


def _random_policy(random: Random, document_id: str, day: int) -> dict:
    return {
        "document_id": document_id,
        "published_on": date(2026, 3, day),
        "title": random.choice(["Title", "Title", "title", None]),
        "body": random.choice(BODIES),
        "source": random.choice(["intranet", "intranet", None]),
    }


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.sample(rows, len(rows) // 10)


def write_edge_case_tables(output_dir: Path, rows: int = 400, seed: int = 1) -> str:
    """Write all input tables to ``output_dir``. The larger tables have about ``rows`` rows."""
    random = Random(seed)
    run_ids = [*RUN_IDS, *(f"r{number}" for number in range(rows // 5))][:rows]
    pools = [("ED", 1, "Emergency", 3), ("ICU", 1, "ICU", 2), ("A-B", 2, "ICU", 2)]
    pools += [("BIG", 2, "Emergency", 1200), ("NONE", 1, "Unknown", 0)]
    terms = [("chest", "body_part", "cardiac"), ("head", "body_part", "neurological")]
    terms += [("cough", "symptom", "respiratory"), ("fall", "symptom", "trauma")]
    terms += [("fièvre", "symptom", "other"), ("mild", "severity_hint", None)]
    policy_versions = [
        (f"D{number}", day) for number in range(rows // 10) for day in (3, 9, 16)
    ]
    tables = {feed.input_table: _feed(random, feed, rows) for feed in FEEDS} | {
        "landing_lines": _random_landing_lines(random, rows),
        "run_manifests": [_manifest(random, run_id) for run_id in run_ids[:-8]],
        "job_runs": _add_duplicates(
            random, [_random_job_run(random, run_id) for run_id in run_ids[2:]]
        ),
        "bed_pools": pools[:rows],
        "bed_requests": _add_duplicates(
            random, [_random_bed_request(random, n * 7) for n in range(rows)]
        ),
        "stored_predictions": _add_duplicates(
            random, [_random_prediction(random) for _ in range(rows // 4)]
        ),
        "policy_documents": _add_duplicates(
            random,
            [
                _random_policy(random, *version)
                for version in policy_versions
                if random.random() < 0.8
            ],
        ),
        "complaint_lexicon": terms[:rows],
        "documents": [
            (number - 1, body, None) for number, body in enumerate(BODIES * 2)
        ][:rows],
    }
    for name, records in tables.items():
        schema = to_arrow_schema(INPUT_SCHEMAS[name])
        row_dicts = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in records
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
