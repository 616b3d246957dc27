"""Tests that compare column functions with plain Python reference results."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from cartlake.functions import dates, numbers, text
from cartlake.functions.cells import split_cells, cast_cell


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_ratios_round_half_up_exactly(spark):
    pairs_df = spark.range(200 * 400).select(
        (F.col("id") % 200).alias("a"), F.expr("id DIV 200 + 1 AS b")
    )
    for a, b, ratio_2dp, ratio_4dp in pairs_df.select(
        "*", *(numbers.rounded_ratio("a", "b", scale) for scale in (2, 4))
    ).collect():
        assert ratio_2dp == math.floor(Fraction(100 * a, b) + Fraction(1, 2)) / 100
        assert (
            ratio_4dp == math.floor(Fraction(10_000 * a, b) + Fraction(1, 2)) / 10_000
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_does_not_raise(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(
        spark, numbers.rounded_ratio("id", "id", 2), numbers.ratio_or_zero("id", "id")
    ) == (None, 0)


def test_formatters_round_exact_double_half_to_even(spark):
    quotients = F.array(
        *(F.col("id") / divisor for divisor in (2, 200, 20_000, 86_400, 0.0007))
    )
    values_df = spark.range(3000).select(F.explode(quotients).alias("x"))
    formatters = (
        text.format_count,
        text.format_money,
        text.format_decimal,
        text.format_percent,
    )
    for x, *formatted in values_df.select(
        "x", *(formatter("x") for formatter in formatters)
    ).collect():
        assert formatted == [f"{x:,.0f}", f"${x:,.0f}", f"{x:.2f}", f"{x:.2%}"]


@pytest.mark.parametrize(
    ("instant", "day", "week"),
    [
        (
            datetime(2025, 3, 1, 23, 59, 59, 999_999, UTC),
            date(2025, 3, 1),
            date(2025, 2, 23),
        ),
        (datetime(2025, 3, 2, tzinfo=UTC), date(2025, 3, 2), date(2025, 3, 2)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
            date(1969, 12, 31),
            date(1969, 12, 28),
        ),
    ],
)
def test_timestamp_truncation_uses_utc(spark, instant, day, week):
    hour = instant.replace(minute=0, second=0, microsecond=0).timestamp()
    timestamp_col = F.lit(instant)
    period_cols = (
        dates.utc_date(timestamp_col),
        dates.utc_week(timestamp_col),
        F.unix_seconds(dates.utc_hour(timestamp_col)),
    )
    assert evaluate(spark, *period_cols) == (day, week, hour)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_cell_parses_numbers_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    integer_cases = {"7": 7, "07": 7, " -7.0 ": -7, "2147483647": 2**31 - 1}
    integer_cases |= dict.fromkeys(
        ["", "7.5", "7.", "+7", "1e2", "n/a", "NaN", "2147483648", "7\t", "٧"]
    )
    double_cases = {"7": 7.0, " .5": 0.5, "-1.25e1": -12.5} | dict.fromkeys(
        ["NaN", "inf", "1e999", "7d", "0x1", "."]
    )
    for data_type, cases in (
        (IntegerType(), integer_cases),
        (DoubleType(), double_cases),
    ):
        assert evaluate(
            spark, *(cast_cell(F.lit(cell), data_type) for cell in cases)
        ) == tuple(cases.values())


def test_split_cells_handles_quoted_empty_and_long_values(spark):
    long_note = 'a "b", ' * 30_000
    cases = {
        ",1,": ["", "1", ""],
        ',"a,b","""",': ["", "a,b", '"', ""],
        'back\\slash,"x\\",2': ["back\\slash", "x\\", "2"],
        '5" nail,"cut off': ['5" nail', '"cut off'],
        '1,"' + long_note.replace('"', '""') + '",2': ["1", long_note, "2"],
    }
    assert evaluate(spark, *(split_cells(F.lit(line)) for line in cases)) == tuple(
        cases.values()
    )
