"""Smoothing and trailing statistics over time series that may be too long for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.moments import pooled_summary_aggregates
from lotlens.functions.times import day_of, start_of_day
from lotlens.operators.running import RunningAggregate, position, add_running_aggregates

# Relative to a weight of one, this is far below double precision.
_MIN_EWMA_WEIGHT = 1e-100
# Regardless of series length, only this many days plus one overlap day have to be processed in one task.
_DAYS_PER_BUCKET = 8


def add_ewma(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    alpha: float,
    output_col: str,
) -> DataFrame:
    """Add ``point_no`` and the exponentially weighted moving average of ``value_col``.

    Timestamps must be unique within a series. The unrolled recurrence is a running sum of values
    scaled by powers of the decay factor. Each series is split into chunks long enough for a weight
    to decay to a negligible value. Each chunk is then seeded with the final sum of the previous
    one, and all chunks are summed in parallel.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight of a new point must lie between 0 and 1")
    decay = 1 - alpha
    chunk_size = math.ceil(math.log(_MIN_EWMA_WEIGHT, decay))
    x = F.col(value_col)
    offset = (F.col("point_no") - 1) % chunk_size
    numbered_df = add_running_aggregates(
        df,
        keys,
        day_of(time_col),
        [time_col],
        point_no=position(),
        _low=RunningAggregate(F.min, x),
        _high=RunningAggregate(F.max, x),
    )
    weight = F.when(F.col("point_no") == 1, 1.0).otherwise(alpha)
    chunk = F.expr(f"(point_no - 1) div {chunk_size}")
    terms_df = numbered_df.withColumns(
        {"_chunk": chunk, "_term": weight * x / F.pow(decay, offset)}
    )
    carry_in_df = terms_df.groupBy(*keys, (chunk + 1).alias("_chunk")).agg(
        (F.sum("_term") * decay**chunk_size).alias("_term")
    )

    chunk_window = (
        Window.partitionBy("_chunk", *keys)
        .orderBy("point_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ewma = F.sum("_term").over(chunk_window) * F.pow(decay, offset)
    return (
        terms_df.unionByName(carry_in_df, allowMissingColumns=True)
        # Clamp to the running min and max so that rounding errors cannot push the average out of range.
        .withColumn(output_col, F.least(F.greatest(ewma, "_low"), "_high"))
        .filter("point_no IS NOT NULL")
        .drop("_chunk", "_term", "_low", "_high")
    )


def _summary_exprs(
    value_sql: str, suffix: str = "", over_clause: str = ""
) -> list[str]:
    """Return the summary statistics as SQL aggregates, or as window functions if ``over_clause`` is given."""
    return [
        f"count({value_sql}) {over_clause} AS n{suffix}",
        f"zeroifnull(avg({value_sql}) {over_clause}) AS mean{suffix}",
        f"zeroifnull(var_pop({value_sql}) {over_clause}) * count({value_sql}) {over_clause} AS m2{suffix}",
        f"min({value_sql}) {over_clause} AS low{suffix}",
        f"max({value_sql}) {over_clause} AS high{suffix}",
    ]


def _lane(keys: Sequence[str], day: Column, days: int) -> Column:
    return F.xxhash64(
        *keys, F.pmod(day, F.lit(days)), F.floor(day / (_DAYS_PER_BUCKET * days))
    )


def repartition_by_time_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    days: int,
    min_partitions: int = 0,
) -> DataFrame:
    """Repartition ``df`` by time bucket (``_lane``): rows with equal ``keys`` on a few dates spaced ``days`` apart.

    Rows on a bucket's last day are also copied to the next bucket, where they are flagged as ``_borrowed``.
    """
    day = F.unix_date(day_of(time_col))
    is_last_day = F.pmod(day + days, F.lit(_DAYS_PER_BUCKET * days)) < days
    replicated_df = df.withColumn(
        "_borrowed",
        F.explode(F.when(is_last_day, F.lit([False, True])).otherwise(F.lit([False]))),
    )
    bucketed_df = replicated_df.withColumn(
        "_lane",
        _lane(keys, F.when(F.col("_borrowed"), day + days).otherwise(day), days),
    )
    if min_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return bucketed_df.repartition(min_partitions, "_lane")
    return bucketed_df.repartition("_lane")


def _summarise_preceding_days(
    dated_df: DataFrame, value_col: str, days: int
) -> DataFrame:
    """Summarise ``value_col`` over the preceding ``days`` days, for each series and day that has rows."""
    daily_df = dated_df.groupBy("_lane", "_series", "_day").agg(
        *map(F.expr, [*_summary_exprs(value_col), "any(_borrowed) AS _copy"])
    )
    # Partition by series so that its overlapping windows can be merged without another shuffle.
    lagged_df = (
        daily_df.filter("NOT _copy")
        .repartition("_series")
        .selectExpr("*", f"explode(sequence(0, {days})) AS _lag")
    )
    preceding_exprs = [
        f"if(_lag > 0, {name}, NULL) AS {name}"
        for name in ("n", "mean", "m2", "low", "high")
    ]
    return (
        lagged_df.selectExpr(
            "_series", "_day + _lag AS _day", "_lag", "0 AS n_over", *preceding_exprs
        )
        .groupBy("_series", "_day")
        .agg(F.min("_lag").alias("_lag"), *pooled_summary_aggregates())
        .filter("_lag = 0")
    )


def add_trailing_summary(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    days: int,
    laned_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add per-series statistics of ``value_col`` over a trailing window of ``days`` days, excluding the current timestamp.

    The output columns are ``n``, ``mean``, ``m2``, ``low`` and ``high``. A sliding window would sort a whole
    series in one task and re-aggregate its frame for every row. Instead, the window is assembled from three
    parts: the rest of its first day, the full days in between, and the current day up to the row. The first
    and current days share a time bucket, so the rows are shuffled once and scanned once in each direction.

    If ``df`` comes from :func:`repartition_by_time_bucket` with the same ``days`` and still has the columns it
    added, set ``laned_by`` to the subset of ``keys`` used there to avoid a second shuffle.
    """
    if days < 2:
        raise ValueError("the period must be at least two days long")
    bucketed_df, laned_by = (
        (repartition_by_time_bucket(df, keys, time_col, days), keys)
        if laned_by is None
        else (df, laned_by)
    )
    day = F.unix_date(day_of(time_col))
    time_of_day = F.col(time_col) - start_of_day(day_of(time_col))
    dated_df = bucketed_df.withColumns(
        {"_series": F.struct(*keys), "_day": day, "_clock": time_of_day}
    )
    replicated_df = dated_df.drop(*keys).selectExpr(
        "*", "explode(if(_borrowed, array(true), array(false, true))) AS _old"
    )
    full_days_df = (
        _summarise_preceding_days(dated_df, value_col, days - 1)
        .withColumn(
            "_for_lane",
            _lane([f"_series.{name}" for name in laned_by], F.col("_day"), days),
        )
        .withColumnsRenamed({"_day": "_for_day", "_series": "_for_series"})
    )
    # Use BETWEEN instead of equality: any additional equi-join key would make Spark reshuffle the rows.
    join_condition = "_lane = _for_lane AND _day BETWEEN _for_day AND _for_day AND _series BETWEEN _for_series AND _for_series"

    # Sort on the hash columns first, which resolves most comparisons without reading the keys.
    rest_of_day_window = (
        "OVER (PARTITION BY _bucket, _lane, _day, _series ORDER BY _clock DESC)"
    )
    day_so_far_window = (
        "OVER (PARTITION BY _lane, _bucket, _day, _series ORDER BY _clock"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    partials_df = (
        replicated_df.withColumn("_day", F.expr(f"if(_old, _day + {days}, _day)"))
        .selectExpr("*", "xxhash64(_day, _series) AS _bucket")
        .selectExpr(
            "*",
            *_summary_exprs(
                f"if(_old, {value_col}, NULL)", "_first", rest_of_day_window
            ),
        )
        .filter("NOT _old")
        .selectExpr("*", *_summary_exprs(value_col, "_own", day_so_far_window))
        # The rows are already partitioned and sorted for a sort-merge join.
        .join(full_days_df.hint("merge"), F.expr(join_condition), "left")
        .fillna(0, ["n", "mean", "m2"])
    )

    def sum_partials(template: str) -> str:
        return " + ".join(template.format(suffix) for suffix in ("_first", "", "_own"))

    return partials_df.selectExpr(
        "*",
        f"try_divide({sum_partials('n{0} * mean{0}')}, {sum_partials('n{0}')}) AS _mean",
    ).selectExpr(
        *[f"_series.{name}" if name in keys else name for name in df.columns],
        f"{sum_partials('n{0}')} AS n",
        "_mean AS mean",
        f"{sum_partials('m2{0} + n{0} * pow(mean{0} - _mean, 2)')} AS m2",
        "least(low_first, low, low_own) AS low",
        "greatest(high_first, high, high_own) AS high",
    )
