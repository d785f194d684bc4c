"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, transform

from tests.building import make_df, values
from wardlake.feeds import BOOLEAN, DOUBLE, INT, TIMESTAMP
from wardlake.functions import parsing, text, time


def evaluate_expression(spark, expression, inputs):
    df = make_df(spark, "x string", [(value,) for value in inputs])
    return dict(
        zip(inputs, df.select(expression(col("x"))).toArrow().column(0).to_pylist())
    )


def test_datetime_parts_use_utc_and_round_down_before_epoch(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    parts_df = make_df(spark, "ts timestamp", [(timestamp,)]).select(
        time.utc_date("ts"), time.utc_hour("ts"), time.truncate_to_hour("ts")
    )
    expected = (date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, tzinfo=UTC))
    assert values(parts_df.toDF("day", "hour", "start")) == [expected]


def test_day_shift_is_24_hours_across_dst_transition(spark):
    df = make_df(spark, "ts timestamp", [(datetime(2026, 3, 8, 12, tzinfo=UTC),)])
    shifted_df = df.select(time.shift_timestamp("ts", -time.DAY).alias("ts"))
    assert values(shifted_df, "ts") == [datetime(2026, 3, 7, 12, tzinfo=UTC)]


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            INT,
            {
                "+07": 7,
                "-3": -3,
                "1e2": None,
                "7.0": None,
                "7\n": None,
                "2147483648": None,
            },
        ),
        (
            DOUBLE,
            {"36.": 36.0, "-.5": -0.5, "37": 37.0, "NaN": None, "1d": None, ".": None},
        ),
        (BOOLEAN, {"YES": True, "1": True, "False": False, "t": None, "": None}),
        (
            TIMESTAMP,
            {
                "2026-03-05T10:00+01:00": datetime(2026, 3, 5, 9, tzinfo=UTC),
                "2026-03-05T10:00:00.5-0130": datetime(
                    2026, 3, 5, 11, 30, 0, 500_000, tzinfo=UTC
                ),
                "2026-03-05T10:00:00": None,
                "2026-03-05": None,
                "2026-13-05T10:00:00Z": None,
            },
        ),
    ],
)
def test_parse_as_returns_null_for_invalid_values(spark, data_type, cases):
    assert (
        evaluate_expression(
            spark, lambda x: parsing.parse_as(x, data_type), list(cases)
        )
        == cases
    )


def test_parses_long_and_quoted_csv_cells(spark):
    long_cell = "x, " * 50_000 + "y"
    cases = {
        ',a," b,""c"" ",': ["", "a", 'b,"c"', ""],
        '"open,1': ['"open', "1"],
        f'"{long_cell}",2': [long_cell, "2"],
    }

    def parse_cells(line):
        return transform(parsing.split_csv_line(line), parsing.cell_text)

    assert evaluate_expression(spark, parse_cells, list(cases)) == cases


def test_lower_case_follows_unicode(spark):
    words = ["ÉTÉ I", "İ", "ΟΔΟΣ"]
    assert evaluate_expression(spark, text.lower_case, words) == {
        word: word.lower() for word in words
    }


def test_sentence_splitting_preserves_long_internal_whitespace(spark):
    whitespace = "  \t" * 100_000
    body = f"{whitespace}a{whitespace}b{whitespace}.{whitespace}.c"
    assert evaluate_expression(spark, text.sentences, [body]) == {
        body: [f"a{whitespace}b", "c"]
    }
