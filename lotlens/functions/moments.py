"""Process capability statistics computed from mergeable summaries.

A set of distances is summarised in the columns ``n``, ``n_over``, ``mean``, ``m2`` (the sum of
squared deviations), ``low`` and ``high``. File-level summaries roll up to panel, lot and product
level without rereading the individual distances, so the raw values are never shuffled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotlens.plant import UPPER_LIMIT

# Floating-point error from scaling can push a value recorded exactly at the limit just above it.
_LIMIT_TOLERANCE = 1e-12


def exceeds_limit(distance: Column, limit: float = UPPER_LIMIT) -> Column:
    """Return whether ``distance`` is strictly greater than ``limit``."""
    return distance > limit + _LIMIT_TOLERANCE


def pooled_mean() -> Column:
    """Return an aggregate expression for the average of ``mean`` weighted by ``n``."""
    return F.expr("try_divide(sum(n * mean), sum(n))")


def between_group_sum_of_squares() -> Column:
    """Return an aggregate expression for the sum of ``n * (mean - pooled mean)²``.

    Uses covariances, which Spark computes in a numerically stable way. The textbook difference of
    two large sums suffers from catastrophic cancellation when the means are close together.
    """
    mean_sum_of_squares = F.expr("covar_pop(n * mean, mean)") - pooled_mean() * F.expr(
        "covar_pop(n, mean)"
    )
    return F.greatest(F.count("mean") * mean_sum_of_squares, F.lit(0.0))


def pooled_summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a group's summaries into one."""
    return [
        F.expr("sum(n) AS n"),
        F.expr("sum(n_over) AS n_over"),
        pooled_mean().alias("mean"),
        (F.sum("m2") + between_group_sum_of_squares()).alias("m2"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
    ]


def sample_stddev() -> Column:
    """Return a summary's sample standard deviation: null if ``n < 2``, exactly 0 if all values are equal."""
    return F.expr(
        "CASE WHEN n < 2 THEN NULL WHEN low = high THEN 0D ELSE sqrt(try_divide(m2, n - 1)) END"
    )


def upper_cpk(limit: float = UPPER_LIMIT) -> Column:
    """Return a summary's one-sided Cpk: negative if the mean exceeds the limit, null if there is no variance."""
    return F.try_divide(limit - F.col("mean"), 3 * sample_stddev())


def capability(limit: float = UPPER_LIMIT) -> list[Column]:
    """Return the unrounded ``mean``, ``stddev`` and ``cpk`` columns of a summary."""
    return [
        F.col("mean"),
        sample_stddev().alias("stddev"),
        upper_cpk(limit).alias("cpk"),
    ]


def round_half_even(value: Column, digits: int) -> Column:
    """Round the way NumPy does: scale, round half to even, then scale back."""
    return F.rint(value * 10**digits) / 10**digits
