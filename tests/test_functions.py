from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.functions.moments import (
    exceeds_limit,
    pooled_summary_aggregates,
    round_half_even,
    sample_stddev,
)
from lotlens.functions.paths import is_gauge_file, lot_id_from_path, panel_id_from_path
from lotlens.functions.text import (
    parse_decimal,
    folded,
    quoted,
    to_sql_literal,
    strip_whitespace,
)
from lotlens.functions.times import (
    combine_date_and_time,
    hour_start,
    is_time_of_day,
    seconds_between,
)
from lotlens.operators.columns import literal_table


def evaluate(spark, expression, values, data_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = [
        "P1  ",
        " \t P1\r\n",
        "\u3000P 1\u00a0 ",
        "\x1fP1\x85",
        "\u200bP1",
        "  ",
        "",
    ]
    assert evaluate(spark, strip_whitespace("x"), [*texts, None]) == [
        *[text.strip() for text in texts],
        None,
    ]


def test_folding_normalizes_case_width_and_whitespace(spark):
    assert set(
        evaluate(spark, folded("x"), ["film-a", " FILM-A", "ｆｉｌｍ－Ａ\u3000"])
    ) == {"film-a"}


def test_only_decimal_numbers_are_parsed(spark):
    valid = ["6.100E-03", "+0.0061", ".0061", "61.e-4", " 0.0061\n", "\u30000.0061"]
    invalid = [
        "NaN",
        "inf",
        "---",
        "0,0061",
        "0.0058mm",
        "",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "１",
        "1_0",
        "1e",
        None,
    ]
    assert evaluate(spark, parse_decimal("x"), valid + invalid) == [0.0061] * len(
        valid
    ) + [None] * len(invalid)


@pytest.mark.parametrize(
    "name", ["オペNo.元", "a `b` c", "it's", "back\\slash", "line\nbreak"]
)
def test_quoted_identifiers_and_literals_round_trip(spark, name):
    df = (
        spark.range(1)
        .selectExpr(f"{to_sql_literal(name)} AS {quoted(name)}")
        .selectExpr(quoted(name))
    )
    assert df.first().asDict() == {name: name}


def test_extracts_lot_and_panel_ids_from_paths(spark):
    paths = [
        "L1/a b/F_0001.csv",
        "F0002.csv",
        "L1/f_0003.csv",
        "L1/F_0004.CSV",
        "F1/G_0005.csv",
    ]
    assert evaluate(spark, is_gauge_file("x"), paths) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate(spark, lot_id_from_path("x"), paths[:2]) == ["L1", "F0002.csv"]
    assert evaluate(spark, panel_id_from_path("x"), paths[:2]) == [
        "L10001",
        "F0002.csv0002",
    ]


def test_validates_and_parses_time_of_day(spark):
    invalid = [
        "08:30",
        "24:00:00",
        "8:60:00",
        "8:00:60",
        " 8:05:03",
        "8:05:03\n",
        "8：05：03",
        "008:05:03",
        "٨:05:03",
        "",
    ]
    assert evaluate(spark, is_time_of_day("x"), ["0:0:0", "23:59:59", *invalid]) == [
        True,
        True,
    ] + [False] * len(invalid)
    assert evaluate(
        spark, combine_date_and_time(F.lit(date(2024, 1, 24)), "x"), ["8:05:3"]
    ) == [datetime(2024, 1, 24, 8, 5, 3)]


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2023, 10, 1, 2, 30, 0, 250_001)
    since_midnight = seconds_between(F.expr("TIMESTAMP_NTZ '2023-10-01 00:00:00'"), "x")
    assert evaluate(spark, since_midnight, [dst_gap_time], "timestamp_ntz") == [
        9000.250001
    ]
    assert evaluate(spark, hour_start("x"), [dst_gap_time], "timestamp_ntz") == [
        datetime(2023, 10, 1, 2)
    ]


def test_rounding_matches_numpy(spark):
    values = [0.125, 0.545, 1.015, 2.675, -0.355]
    assert (
        evaluate(spark, round_half_even(F.col("x"), 2), values, "double")
        == np.round(values, 2).tolist()
    )


@pytest.mark.parametrize(
    "limit, written", [(13.5, "0.0135"), (4.1, "0.0041"), (5.1, "0.0051")]
)
def test_parsed_value_equal_to_limit_does_not_exceed_it(spark, limit, written):
    assert evaluate(
        spark,
        exceeds_limit(parse_decimal("x") * 1000, limit),
        [written, written + "01"],
    ) == [False, True]


def test_pooled_stddev_is_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(1)
    groups = [1e6 + rng.normal(0, 1e-3, size) for size in (1, 2, 40, 7, 300)]
    summaries = [
        (len(g), 0, g.mean(), g.var() * len(g), g.min(), g.max()) for g in groups
    ]
    summaries.append((0, 0, None, 0.0, None, None))
    df = literal_table(
        spark,
        summaries,
        "n long, n_over long, mean double, m2 double, low double, high double",
    )
    [stddev] = df.agg(*pooled_summary_aggregates()).select(sample_stddev()).first()
    assert stddev == pytest.approx(np.concatenate(groups).std(ddof=1), rel=1e-6)
