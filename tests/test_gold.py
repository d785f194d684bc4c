"""Test the gold tables and a dashboard panel against hand-computed expected rows."""

import pytest

from tests.building import at, records, values
from wardlake.feeds import (
    ADMIT,
    ADT,
    COMPLAINTS,
    DISCHARGE,
    FEEDS,
    TRANSFER,
    TRIAGE,
    VITALS,
)
from wardlake.layers import queries as layers
from wardlake.reports import queries as reports
from wardlake.sources.dataset import DEFAULT_CLOCK


@pytest.fixture
def folder_of(spark, root):
    def write_feeds(overrides_by_feed):
        for feed in FEEDS:
            df = records(spark, feed, *overrides_by_feed.get(feed, []))
            df.write.parquet((root / f"{feed.input_table}.parquet").uri)
        return root.uri

    return write_feeds


def test_patient_360_excludes_data_from_previous_encounters(spark, folder_of):
    revisit = {"encounter_id": "E2", "event_ts": at(5)}
    p2 = {"patient_id": "P2"}
    input_dir = folder_of(
        {
            TRIAGE: [
                {},
                revisit,
                {"encounter_id": "E3", "event_ts": at(9), "age": 121},
                p2,
            ],
            VITALS: [
                {"event_ts": at(8), "spo2": 80},
                p2 | {"event_ts": at(2)},
                p2 | {"spo2": 1},
            ],
            COMPLAINTS: [
                {"event_ts": at(8)},
                revisit | {"chief_complaint_raw": " Chest PAIN "},
            ],
            ADT: [
                {"bed_id": "A-1"},
                p2,
                p2 | {"event_type": TRANSFER, "department": "ICU"},
            ],
        }
    )
    cols = (
        "patient_id encounter_id latest_spo2 chief_complaint_clean current_department"
    )
    assert values(
        layers.patient_360(spark, input_dir), *cols.split(), "is_currently_admitted"
    ) == [
        ("P1", "E2", None, "chest pain", None, False),
        ("P2", "E1", 98, None, "ICU", True),
    ]


@pytest.mark.parametrize(
    "differences, figures",
    [
        ({}, (None, None, None, None, None)),
        ({TRIAGE: [{}], ADT: [{"event_type": DISCHARGE}]}, (0, 0, 0, 0, None)),
        ({TRIAGE: [{}], ADT: [{"department": None}]}, (1, None, None, None, 3)),
        (
            {TRIAGE: [{}, {"patient_id": "P2"}], ADT: [{"department": "icu"}]},
            (1, 0, 0, 0, 3),
        ),
    ],
)
def test_kpi_is_null_only_when_unknown_for_all_patients(
    spark, folder_of, differences, figures
):
    kpis_df = layers.hospital_command_center(spark, folder_of(differences))
    assert values(kpis_df) == [(*figures, DEFAULT_CLOCK)]


def test_flow_panel_applies_limit_before_pivot(spark, folder_of):
    types = ADMIT, TRANSFER, DISCHARGE
    events = [
        {"event_ts": at(hour), "event_type": type_}
        for hour in range(40)
        for type_ in types
    ]
    pivot_df = reports.flow_pivot(spark, folder_of({ADT: events}))
    assert values(pivot_df) == [
        (at(6), 1, 0, 0),
        *((at(hour), 1, 1, 1) for hour in range(7, 40)),
    ]
