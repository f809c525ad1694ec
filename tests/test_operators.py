"""Test the generic operators against brute-force results on data with nulls, ties and a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotlens.functions.moments import sample_stddev
from lotlens.operators.columns import (
    SchemaError,
    move_columns_to_front,
    literal_table,
    rename,
    union_tables,
)
from lotlens.operators.joins import (
    asof_join,
    join_wide_tables,
    semi_join,
    build_key_filter,
    left_join_suffixed,
    lookup_join,
)
from lotlens.operators.linear import NotConvergedError, solve
from lotlens.operators.ranks import exact_quantiles, value_counts, add_average_rank
from lotlens.operators.reshape import (
    collect_pivot_values,
    first_row_per_group,
    unpivot_table,
)
from lotlens.operators.running import (
    RunningAggregate,
    position,
    previous_row,
    add_running_aggregates,
)
from lotlens.operators.series import add_ewma, add_trailing_summary
from tests.compare import collect_sorted_rows

START = datetime(2023, 9, 29)
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
timed_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "cold", None]),
        st.sampled_from(
            [None, *[START + timedelta(hours=12 * step) for step in range(9)]]
        ),
        st.integers(0, 3),
    ),
    min_size=25,
    max_size=40,
)


def test_running_aggregates_are_independent_of_block_size(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), step, rng.randrange(-5, 6))
        for step in range(120)
    ]
    expected = []
    for key, step, _ in rows:
        window_rows = [row for row in rows[: step + 1] if row[0] == key]
        expected.append(
            (
                step,
                len(window_rows),
                sum(row[2] for row in window_rows),
                window_rows[-2][1] if window_rows[1:] else None,
            )
        )
    df = literal_table(
        spark, rng.sample(rows, len(rows)), "key string, step int, x int"
    )
    for block in (F.lit(0), F.expr("step div 7"), F.col("step")):
        aggregates = {
            "number": position(),
            "total": RunningAggregate(F.sum, F.col("x")),
            "before": previous_row("step"),
        }
        result = add_running_aggregates(df, ["key"], block, ["step"], **aggregates)
        assert (
            collect_sorted_rows(
                result.selectExpr("step", "number", "total", "before.step")
            )
            == expected
        )


@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("forward", [True, False])
@few_examples
@given(left=timed_rows, right=timed_rows)
def test_asof_join_matches_brute_force_search(spark, strict, forward, left, right):
    def find_expected_match(key, time):
        if key is None or time is None:
            return None, None
        gaps = [
            ((t - time) if forward else (time - t), -x, t)
            for k, t, x in right
            if k == key and t
        ]
        gaps = [
            gap
            for gap in gaps
            if gap[0] > timedelta(0) or (gap[0] == timedelta(0) and not strict)
        ]
        return (min(gaps)[2], -min(gaps)[1]) if gaps else (None, None)

    left_df = literal_table(
        spark,
        [(i, *row[:2]) for i, row in enumerate(left)],
        "id int, key string, t timestamp_ntz",
    )
    right_df = literal_table(spark, right, "key string, marked timestamp_ntz, x int")
    joined = asof_join(left_df, right_df, ["key"], "t", "marked", strict, forward)
    assert collect_sorted_rows(joined, "id", "marked", "x") == [
        (i, *find_expected_match(*row[:2])) for i, row in enumerate(left)
    ]


def make_skewed_tables(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=24).selectExpr(
        "id", "if(id % 3 > 0, 0, id % 3000) AS key"
    )
    return skewed_df, spark.range(2000).groupBy(F.col("id").alias("key")).agg(
        F.max(F.col("id") * 2).alias("x")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure(NO_BROADCAST_CONF)
    skewed_df, lookup_df = make_skewed_tables(spark)
    salted = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how).select(salted.columns)
    )


def largest_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_salting_distributes_hot_key_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "16"})
    skewed_df, lookup_df = make_skewed_tables(spark)
    assert largest_partition_share(skewed_df.join(lookup_df, "key")) > 0.6
    single_partition_df = skewed_df.coalesce(1)
    duplicates_df = skewed_df.drop("id")
    for variant in (skewed_df, single_partition_df, duplicates_df):
        assert (
            largest_partition_share(lookup_join(variant, lookup_df, ["key"], "inner"))
            < 0.2
        )


def test_salted_join_does_not_drop_or_duplicate_rows_after_shuffle_loss(
    spark, configure
):
    configure(NO_BROADCAST_CONF)
    skewed_df, lookup_df = make_skewed_tables(spark)
    joined = lookup_join(skewed_df, lookup_df, ["key"]).select("id").rdd
    partition_ids = range(joined.getNumPartitions())
    before = spark.sparkContext.runJob(joined, iter, list(partition_ids[::2]))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after = spark.sparkContext.runJob(joined, iter, list(partition_ids[1::2]))
    assert before and after
    assert sorted(row.id for row in before + after) == list(range(30_000))


def test_aqe_splits_skewed_partitions_in_unsalted_lookup_join(spark, configure):
    low_thresholds_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    configure(
        NO_BROADCAST_CONF | low_thresholds_conf | {"spark.sql.shuffle.partitions": "16"}
    )
    skewed_df, lookup_df = make_skewed_tables(spark)
    assert (
        largest_partition_share(
            lookup_join(skewed_df, lookup_df, ["key"], "inner", salt=False)
        )
        < 0.2
    )


def test_null_keys_match_in_lookup_join_but_not_in_semi_join(spark):
    df = literal_table(spark, [("a",), (None,), ("b",)], "key string")
    lookup_df = literal_table(spark, [("a", 1), (None, 2)], "key string, x int")
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df.union(lookup_df), ["key"])) == [
        ("a",)
    ]


def test_suffixed_join_renames_only_colliding_columns_and_keeps_duplicate_matches(
    spark,
):
    left = literal_table(spark, [("a", 1), ("b", 2), (None, 3)], "key string, x int")
    right = literal_table(
        spark,
        [("a", 7, 8), ("a", 7, 8), (None, 0, 0), ("c", 0, 0)],
        "key string, x int, y int",
    )
    joined = left_join_suffixed(left, right, ["key"], "_r")
    assert joined.columns == ["key", "x", "x_r", "y"]
    assert collect_sorted_rows(joined) == [
        ("a", 1, 7, 8),
        ("a", 1, 7, 8),
        ("b", 2, None, None),
        (None, 3, None, None),
    ]


def test_join_wide_tables_keeps_all_left_rows_and_rejects_column_collisions(spark):
    df = literal_table(spark, [("a", 0), ("a", 1), ("c", 2)], "key string, x int")
    first, second = (
        literal_table(spark, [row], "key string, x int") for row in [("b", 5), ("a", 6)]
    )
    joined = join_wide_tables(
        df, {"_1": first, "_2": second, "_bare": first.select("key")}, "key"
    )
    assert joined.columns == ["key", "x_1", "x_2", "x"]
    assert collect_sorted_rows(joined) == [
        ("a", None, 6, 0),
        ("a", None, 6, 1),
        ("c", None, None, 2),
    ]
    with pytest.raises(SchemaError, match="x"):
        join_wide_tables(df, {"": first}, "key")


def test_first_row_per_group_sorts_nulls_last_and_never_mixes_rows(spark):
    rows = [
        ("a", None, 0),
        ("a", 2, 5),
        ("a", 1, None),
        ("b", 1, None),
        ("b", 1, 9),
        ("c", None, None),
    ]
    df = literal_table(spark, rows, "key string, t int, `x.y` int")
    assert collect_sorted_rows(first_row_per_group(df, ["key"], ["t", "x.y"])) == [
        ("a", 1, None),
        ("b", 1, 9),
        ("c", None, None),
    ]
    first_rows_df = first_row_per_group(df, ["key"], ["t", "x.y"], F.count("*"))
    assert collect_sorted_rows(first_rows_df) == [
        ("a", 3, 1, None),
        ("b", 2, 1, 9),
        ("c", 1, None, None),
    ]


def test_unpivot_keeps_empty_strings_and_optionally_all_null_rows(spark):
    rows = [(1, 2, START, ""), (2, None, None, None)]
    df = literal_table(spark, rows, "id int, `a.b` int, t timestamp_ntz, s string")
    expected = [
        (1, "a.b", 2.0, None, None),
        (1, "s", None, None, ""),
        (1, "t", None, START, None),
    ]
    assert collect_sorted_rows(unpivot_table(df, ["id"])) == expected
    assert collect_sorted_rows(unpivot_table(df, ["id"], keep_empty_rows=True)) == [
        *expected,
        (2, None, None, None, None),
    ]


def test_too_many_pivot_values_raises_instead_of_truncating(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    assert [row.id for row in collect_pivot_values(spark.range(3), "units")] == [
        0,
        1,
        2,
    ]
    with pytest.raises(SchemaError, match="more than 3 units"):
        collect_pivot_values(spark.range(4), "units")


def test_column_helpers(spark):
    df = literal_table(spark, [(1, None, "")], "a int, `b.c` int, d string")
    assert move_columns_to_front(df, ["d"]).columns == ["d", "a", "b.c"]
    assert rename(df, {"a": "d", "d": "a"}).columns == ["d", "b.c", "a"]
    assert collect_sorted_rows(
        union_tables({"p": df.select("a"), "q": df.select("d")})
    ) == [("p", 1, None), ("q", None, "")]


def test_quantiles_and_ranks_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {
        "ties": rng.integers(-3, 4, 200),
        "wide": rng.normal(0, 1e6, 101),
        "close": 5 + rng.random(60) / 1e6,
        "extreme": rng.choice([-1, 1], 80) * 10 ** rng.uniform(-300, 305, 80),
        None: [4],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = literal_table(spark, [*rows, ("ties", None)], "key string, x double")
    quantiles = {"lowest": 0, "median": 0.5, "p95": 0.95, "highest": 1}
    actual = exact_quantiles(
        value_counts(df, ["key"], "x"), ["key"], "x", quantiles
    ).collect()
    assert {row.key: list(row[1:]) for row in actual} == {
        key: pytest.approx(np.quantile(values, list(quantiles.values())), rel=1e-12)
        for key, values in groups.items()
    }
    ranked = pd.DataFrame(
        collect_sorted_rows(add_average_rank(df, ["key"], {"r": "x"})),
        columns=["key", "x", "r"],
    )
    assert ranked.r.equals(ranked.groupby("key", dropna=False).x.rank())


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_ewma_matches_recursive_formula_across_chunks(spark, weight):
    values = np.random.default_rng(3).normal(0, 5, 2500)
    rows = [("long", START + timedelta(hours=i), x) for i, x in enumerate(values)]
    rows += [("flat", START + timedelta(days=i), 12.3) for i in range(50)]
    df = literal_table(spark, rows, "key string, t timestamp_ntz, x double")
    actual = collect_sorted_rows(
        add_ewma(df, ["key"], "t", "x", weight, "smooth"), "key", "point_no", "smooth"
    )
    assert actual[:50] == [("flat", point_no, 12.3) for point_no in range(1, 51)]
    expected = pd.Series(values).ewm(alpha=weight, adjust=False).mean()
    assert [row[2] for row in actual[50:]] == pytest.approx(
        expected.tolist(), abs=1e-11
    )


def test_trailing_summary_includes_window_start_and_excludes_window_end(spark):
    rng = random.Random(4)
    times = [
        START + timedelta(hours=8 * step, microseconds=offset)
        for step in range(40)
        for offset in (0, 1)
    ]
    rows = [
        (rng.choice(["hot", "hot", None]), rng.choice(times), 1e4 + rng.randrange(4))
        for _ in range(150)
    ]
    df = literal_table(spark, rows, "key string, t timestamp_ntz, x double")
    actual = (
        add_trailing_summary(df, ["key"], "t", "x", days=3)
        .withColumn("stddev", sample_stddev())
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        values = [
            x
            for key, t, x in rows
            if key == row.key and row.t - timedelta(days=3) <= t < row.t
        ]
        assert (row.n, row.low, row.high) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        if len(values) > 1:
            assert (row.mean, row.stddev) == pytest.approx(
                (np.mean(values), np.std(values, ddof=1)), abs=1e-9
            )


def test_trailing_summary_spans_time_bucket_boundaries(spark):
    rows = [
        ("a", START + timedelta(hours=7 * step), float(step)) for step in range(200)
    ]
    df = literal_table(spark, rows, "key string, t timestamp_ntz, x double")
    actual = collect_sorted_rows(
        add_trailing_summary(df, ["key"], "t", "x", days=2), "x", "n", "low", "high"
    )
    assert actual == [
        (0, 0, None, None),
        *[(x, min(x, 6), max(x - 6, 0), x - 1) for x in range(1, 200)],
    ]


def make_linear_system(spark, matrix, rhs):
    terms = [
        (str(i), str(j), float(x))
        for (i, j), x in np.ndenumerate(np.array(matrix))
        if x
    ]
    return (
        literal_table(
            spark, terms, "equation string, unknown string, coefficient double"
        ),
        literal_table(
            spark,
            [(str(i), float(x)) for i, x in enumerate(rhs)],
            "unknown string, x double",
        ),
    )


@pytest.mark.parametrize(
    "matrix",
    [[[4, 1, 0], [1, 9, 2], [0, 2, 3]], [[1, -0.9, 0], [-0.1, 1, -0.9], [0, 0, 1]]],
)
def test_solve_matches_numpy(spark, matrix):
    solution = solve(*make_linear_system(spark, matrix, [1, -2, 3]))
    assert [x for _, x in collect_sorted_rows(solution)] == pytest.approx(
        np.linalg.solve(matrix, [1, -2, 3]), abs=1e-9
    )


@pytest.mark.parametrize(
    "matrix, max_iterations", [([[1, 1], [1, 1]], 9), ([[4, 1], [1, 9]], 1)]
)
def test_solve_raises_when_not_converged(spark, matrix, max_iterations):
    with pytest.raises(NotConvergedError):
        solve(*make_linear_system(spark, matrix, [1, 2]), max_iterations)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_keys = {
        key
        for key, in spark.range(20_000)
        .where(build_key_filter(spark.range(500))(F.col("id")))
        .collect()
    }
    assert matched_keys >= set(range(500)) and len(matched_keys) < 1_500


def test_join_wide_tables_salts_hot_keys_with_one_shuffle_per_table(
    spark, configure, capsys
):
    configure(NO_BROADCAST_CONF)
    skewed_df = spark.range(1_503).selectExpr("nullif(least(id, 3), 0) AS key")
    lookup_df = literal_table(
        spark, [(None, "none"), (2, "cold"), (3, "hot")], "key int, x string"
    )
    joined = join_wide_tables(
        skewed_df, {"_a": lookup_df, "_b": lookup_df.where("key = 3")}, "key"
    )
    joined.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 3 and "_salt" in plan
    expected = {
        (None, None, None): 1,
        (1, None, None): 1,
        (2, "cold", None): 1,
        (3, "hot", "hot"): 1_500,
    }
    assert Counter(collect_sorted_rows(joined)) == expected
