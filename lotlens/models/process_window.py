"""Learn an interpretable process window: sensor, wait time and recipe limits within which panels stay capable.

The window starts unconstrained and is narrowed one rule at a time, following Friedman and Fisher's
patient rule induction method (PRIM). Each iteration aggregates the remaining panels and excludes
the range or recipe with the most significant excess of low-Cpk panels. Sensor readings are split by
unit, so every limit maps to an adjustable setting. Features are binned and repartitioned by lot
once, after which each iteration shuffles only the per-bin sums.
"""

import json
import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.text import quoted, to_sql_literal
from lotlens.models.features import ProcessSetting, add_lot_features, add_settings_map
from lotlens.models.predictions import train_test_label
from lotlens.operators.columns import literal_table
from lotlens.operators.reshape import collect_pivot_values
from lotlens.plans.capability import compute_panel_capability
from lotlens.plans.context import filter_wait_columns
from lotlens.plant import CAPABLE_CPK, HISTORY_CUTOFF, RECIPE_FACTORS, TEST_PERIOD_START
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize, session_settings, run_concurrently

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate thresholds are placed at every 5th percentile of a feature.
_BIN_QUANTILES = [step / 20 for step in range(1, 20)]
_BINS_PER_FEATURE = len(_BIN_QUANTILES) + 1
# Minimum share of training panels a rule must exclude. This also bounds the number of recipes collected.
_MIN_EXCLUDED_SHARE = 0.02

_LOT_SUM_COLUMNS = ("n", "low", "low_squared", "low_times_n", "n_squared")
_MAX_COUNTS_PER_CHUNK = 1 << 20
# Keep Arrow batches small because each panel has hundreds of numeric features.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}

_RULES_SCHEMA = (
    "rule_no int, input string, process string, unit string, sensor string, recipe string, rule string, "
    "lower_limit double, upper_limit double, avoid string"
)
_NULL_SETTING = (None,) * len(ProcessSetting._fields)

# Maps each numeric feature to its candidate thresholds, in ascending order.
BinEdges = Mapping[str, Sequence[float]]


class BinStats(NamedTuple):
    """Total and low-Cpk panel counts for one bin of a numeric feature, or for one recipe.

    ``lot_sums`` holds the sums of ``n_low**2``, ``n_low * n`` and ``n**2`` over the lots in the bin.
    """

    input: str | None
    cuts_below: int | None
    recipe: str | None
    n: int
    n_low: int
    lot_sums: Sequence[float]


class Rule(NamedTuple):
    """A condition on one feature. Panels with a null value satisfy it."""

    input: str
    relation: Literal[">", "<=", "!="]
    value: float | str

    def tested(self) -> str:
        """Return the feature as SQL: a column for a recipe, otherwise an entry of the ``numbers`` map."""
        return (
            quoted(self.input)
            if self.relation == "!="
            else f"numbers[{to_sql_literal(self.input)}]"
        )

    def holds(self) -> str:
        """Return the rule as a SQL predicate."""
        value = (
            to_sql_literal(self.value) if self.relation == "!=" else f"{self.value!r}D"
        )
        return f"coalesce({self.tested()} {self.relation} {value}, true)"

    def describe(self) -> tuple:
        """Return the feature name, setting fields, rule text, lower limit, upper limit and recipe to avoid."""
        setting = (
            ProcessSetting(*json.loads(self.input))
            if self.input.startswith("[")
            else None
        )
        name = " ".join(filter(None, setting)) if setting else self.input
        values = [
            self.value if self.relation == relation else None
            for relation in (">", "<=", "!=")
        ]
        return (
            name,
            *(setting or _NULL_SETTING),
            f"{name} {self.relation} {self.value!r}",
            *values,
        )


def _rules_to_sql(rules: Sequence[Rule]) -> str:
    return " AND ".join(["true", *[rule.holds() for rule in rules]])


def _compute_bin_indices(cuts: BinEdges, names: pa.Array, values: pa.Array) -> pa.Array:
    """Map each panel's lists of feature names and values to a list of bin indices, skipping nulls."""
    edge_matrix = np.full((len(_BIN_QUANTILES), len(cuts)), np.inf)
    for feature_idx, edges in enumerate(cuts.values()):
        edge_matrix[: len(edges), feature_idx] = edges
    is_valid = values.flatten().is_valid().to_numpy(zero_copy_only=False)
    valid_values = values.flatten().drop_null().to_numpy()
    feature_indices = pc.index_in(
        names.flatten().filter(is_valid), pa.array(list(cuts), pa.string())
    ).to_numpy()
    bin_indices = feature_indices * _BINS_PER_FEATURE + sum(
        valid_values > edge_row[feature_indices] for edge_row in edge_matrix
    )
    offsets = np.r_[0, np.cumsum(is_valid)][
        np.r_[0, np.cumsum(values.value_lengths().fill_null(0).to_numpy())]
    ]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), bin_indices.astype(np.int32)
    )


def _bin_features(
    panels: DataFrame, cuts: BinEdges, recipes: Sequence[str]
) -> DataFrame:
    """Replace ``numbers`` with bin indices in ``slices`` and materialize, partitioned and sorted by lot."""
    bin_udf = F.arrow_udf(
        lambda names, values: _compute_bin_indices(cuts, names, values), "array<int>"
    )
    bin_indices = bin_udf(
        F.map_keys("numbers"), F.map_values("numbers").cast("array<double>")
    )
    binned_df = panels.select(
        "lot_id", "is_low", *map(quoted, recipes), bin_indices.alias("slices")
    )
    with session_settings(panels.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(
            binned_df.repartition("lot_id").sortWithinPartitions("lot_id")
        )


def _rule_to_bin_sql(rule: Rule, cuts: BinEdges) -> str:
    """Return the rule as a SQL predicate on the output of :func:`_bin_features`."""
    if rule.relation == "!=":
        return rule.holds()
    first_bin = list(cuts).index(rule.input) * _BINS_PER_FEATURE
    split_bin = first_bin + cuts[rule.input].index(rule.value) + 1
    excluded_bins = (
        range(first_bin, split_bin)
        if rule.relation == ">"
        else range(split_bin, first_bin + _BINS_PER_FEATURE)
    )
    return f"NOT arrays_overlap(slices, array({', '.join(map(str, excluded_bins))}))"


def _sum_lot_terms(
    n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum :data:`_LOT_SUM_COLUMNS` per bin over the lots in a partition. Rows must be sorted by lot."""

    def sum_terms(counts: np.ndarray) -> np.ndarray:
        n, n_low = counts.sum(axis=1), counts[:, 1]
        return np.array(
            [term.sum(axis=0) for term in (n, n_low, n_low * n_low, n_low * n, n * n)]
        )

    chunk_size = max(_MAX_COUNTS_PER_CHUNK // n_slices, 1)
    # Carry over the last lot's counts (by is_low and bin), since the lot may continue in the next chunk.
    sums = 0
    last_lot_id = None
    carry = np.zeros((1, 2, n_slices), np.int64)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        lot_ids = np.array([last_lot_id, *chunk["lot_id"].to_pylist()], object)
        lot_idx = np.cumsum(lot_ids[1:] != lot_ids[:-1])
        row_idx = 2 * lot_idx + chunk["is_low"].fill_null(False).to_numpy(
            zero_copy_only=False
        )
        bin_indices = chunk["slices"]
        flat_indices = (
            np.repeat(row_idx * n_slices, bin_indices.value_lengths().to_numpy())
            + bin_indices.flatten().to_numpy()
        )
        counts = np.bincount(
            flat_indices, minlength=(lot_idx[-1] + 1) * 2 * n_slices
        ).reshape(-1, 2, n_slices)
        counts[:1] += carry
        sums = sums + sum_terms(counts[:-1])
        last_lot_id = lot_ids[-1]
        carry = counts[-1:]
    yield pa.record_batch(
        {
            "slice_no": np.arange(n_slices),
            **dict(zip(_LOT_SUM_COLUMNS, sums + sum_terms(carry))),
        }
    )


def _aggregate_numeric_bins(panels: DataFrame, cuts: BinEdges) -> list[BinStats]:
    """Return statistics for each non-empty numeric bin in the output of :func:`_bin_features`."""
    feature_names = list(cuts)
    schema = ", ".join(f"{name} bigint" for name in ("slice_no", *_LOT_SUM_COLUMNS))
    sum_partition = partial(
        _sum_lot_terms, max(len(feature_names), 1) * _BINS_PER_FEATURE
    )
    partial_sums_df = (
        panels.select("lot_id", "is_low", "slices")
        .mapInArrow(sum_partition, schema)
        .filter("n > 0")
    )
    totals = (
        partial_sums_df.groupBy("slice_no").agg(*map(F.sum, _LOT_SUM_COLUMNS)).collect()
    )
    return [
        BinStats(
            feature_names[bin_idx // _BINS_PER_FEATURE],
            bin_idx % _BINS_PER_FEATURE,
            None,
            n,
            n_low,
            lot_sums,
        )
        for bin_idx, n, n_low, *lot_sums in sorted(totals)
    ]


def _aggregate_recipe_bins(
    panels: DataFrame, recipes: Sequence[str], least: float
) -> list[BinStats]:
    """Return statistics for each recipe with ``least`` or more panels, plus a grand total with a null ``input``."""
    stack_args = ", ".join(
        [
            "string(NULL), string(NULL)",
            *[f"{to_sql_literal(name)}, {quoted(name)}" for name in recipes],
        ]
    )
    lot_sums_sql = (
        "array(sum(pow(n_low, 2)), sum(double(n_low) * n), sum(pow(n, 2))) AS lot_sums"
    )
    totals_df = (
        panels.selectExpr(
            "lot_id",
            "is_low",
            f"stack({len(recipes) + 1}, {stack_args}) AS (input, recipe)",
        )
        .groupBy("input", "recipe", "lot_id")
        .agg(F.count("*").alias("n"), F.count_if("is_low").alias("n_low"))
        .groupBy("input", "recipe")
        .agg(F.sum("n").alias("n"), F.sum("n_low").alias("n_low"), F.expr(lot_sums_sql))
        .filter(f"input IS NULL OR (recipe IS NOT NULL AND n >= {least})")
    )
    return [BinStats(name, None, *fields) for name, *fields in totals_df.collect()]


def _generate_candidate_rules(
    name: str, bins: Sequence[BinStats], edges: Sequence[float]
) -> Iterator[tuple[Rule, list[BinStats]]]:
    """Yield each candidate rule for one feature, along with the bins it would exclude."""
    yield from (
        (Rule(name, "!=", row.recipe), [row]) for row in bins if row.recipe is not None
    )
    for edge_idx, edge in enumerate(edges):
        yield Rule(name, ">", edge), [row for row in bins if row.cuts_below <= edge_idx]
        yield Rule(name, "<=", edge), [row for row in bins if row.cuts_below > edge_idx]


def _score_rules(
    bins: Sequence[BinStats], cuts: BinEdges
) -> Iterator[tuple[float, Rule, int, int]]:
    """Yield ``(z_score, rule, n_excluded, n_remaining)`` per rule, scoring the excess of low-Cpk panels it excludes."""
    [overall] = [row for row in bins if row.input is None]
    for name in sorted({row.input for row in bins} - {None}):
        feature_bins = [row for row in bins if row.input == name]
        # Compare a reading only among the panels that have it, to control for the effect of its recipe.
        baseline_bins = feature_bins if name in cuts else [overall]
        n_baseline = sum(row.n for row in baseline_bins)
        low_rate = sum(row.n_low for row in baseline_bins) / n_baseline
        # Panels in the same lot are correlated, so the variance is clustered by lot.
        sum_squares = sum(
            low2 - 2 * low_rate * cross + low_rate**2 * n2
            for low2, cross, n2 in (row.lot_sums for row in feature_bins)
        )
        panel_variance = max(
            sum_squares / sum(row.n for row in feature_bins), low_rate * (1 - low_rate)
        )
        for rule, excluded_bins in _generate_candidate_rules(
            name, feature_bins, cuts.get(name, ())
        ):
            n = sum(row.n for row in excluded_bins)
            n_low = sum(row.n_low for row in excluded_bins)
            if variance := panel_variance * n * (1 - n / n_baseline):
                yield (n_low - low_rate * n) / math.sqrt(
                    variance
                ), rule, n, overall.n - n


def learn_rules(
    train_df: DataFrame,
    recipes: Sequence[str],
    min_coverage: float = 0.3,
    min_z: float = 3.5,
) -> list[Rule]:
    """Greedily learn rules that exclude ``is_low`` panels while retaining at least ``min_coverage`` of all panels.

    ``train_df`` needs a ``numbers`` map of numeric features and a column for each of ``recipes``. Each
    iteration adds the highest-scoring rule, until no eligible rule has a z-score of at least ``min_z``.
    """
    values_df = train_df.selectExpr("explode(numbers)").filter("value IS NOT NULL")
    quantiles = collect_pivot_values(
        values_df.groupBy("key").agg(F.percentile_approx("value", _BIN_QUANTILES)),
        "inputs",
    )
    bin_edges = {
        name: sorted({float(f"{value:.4g}") for value in values})
        for name, values in quantiles
    }
    n_train = train_df.count()
    min_excluded = max(_MIN_EXCLUDED_SHARE * n_train, 1)

    rules = []
    remaining_df = materialize(_bin_features(train_df, bin_edges, recipes))
    while n_train:
        agg_jobs = partial(_aggregate_numeric_bins, remaining_df, bin_edges), partial(
            _aggregate_recipe_bins, remaining_df, recipes, min_excluded
        )
        bins = list(chain(*run_concurrently(train_df.sparkSession, *agg_jobs)))
        eligible_rules = [
            (z_score, rule)
            for z_score, rule, n_excluded, n_remaining in _score_rules(bins, bin_edges)
            if z_score >= min_z
            and n_excluded >= min_excluded
            and n_remaining >= min_coverage * n_train
        ]
        if not eligible_rules:
            break
        rules.append(max(eligible_rules)[1])
        remaining_df = remaining_df.filter(_rule_to_bin_sql(rules[-1], bin_edges))
    return rules


def evaluate_rules(panels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules cumulatively and return the panel count and capable share after each one.

    Rule 0 is the unfiltered baseline. ``set_point`` is the feature's mean over the capable training
    panels that satisfy all rules.
    """
    stack_rows = ["0, true, double(NULL)"] + [
        f"{rule_no}, {_rules_to_sql(rules[:rule_no])}, {'NULL' if rule.relation == '!=' else rule.tested()}"
        for rule_no, rule in enumerate(rules, start=1)
    ]
    agg_exprs = [
        F.expr(
            "avg(value) FILTER (WHERE in_window AND NOT is_low AND data_split = 'train') AS set_point"
        )
    ]
    for split in ("train", "test"):
        condition = f"inside AND data_split = '{split}'"
        agg_exprs.append(F.expr(f"count_if({condition}) AS n_{split}"))
        agg_exprs.append(
            F.expr(
                f"avg(double(NOT is_low)) FILTER (WHERE {condition}) AS {split}_capable_share"
            )
        )
    metrics_df = (
        panels.selectExpr("*", f"{_rules_to_sql(rules)} AS in_window")
        .selectExpr(
            "*",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule_no, inside, value)",
        )
        .groupBy("rule_no")
        .agg(*agg_exprs)
    )
    rule_rows = [(0, None, *_NULL_SETTING, "all panels", None, None, None)]
    rule_rows += [
        (rule_no, *rule.describe()) for rule_no, rule in enumerate(rules, start=1)
    ]
    return literal_table(panels.sparkSession, rule_rows, _RULES_SCHEMA).join(
        metrics_df, "rule_no"
    )


def process_window_rules(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_PERIOD_START,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Propose limits and set points within which panels stay capable, validated on a later test period."""
    plant = PlantTables(spark, data_dir)
    panels = (
        compute_panel_capability(plant.gauge_files())
        .filter("cpk IS NOT NULL")
        .select(
            "material_id",
            "lot_id",
            train_test_label("measured_at", test_from).alias("data_split"),
            (F.col("cpk") < CAPABLE_CPK).alias("is_low"),
        )
    )
    features_df = add_settings_map(
        add_lot_features(panels, plant.history(), plant.products(), cutoff),
        plant.logs(),
    )
    wait_entries = ", ".join(
        f"'{name}', double({quoted(name)})"
        for name in filter_wait_columns(features_df.columns)
    )
    numbers_sql = (
        f"map_concat(coalesce(settings, map()), map({wait_entries})) AS numbers"
    )
    features_df = materialize(
        features_df.selectExpr(
            "lot_id", "data_split", "is_low", *RECIPE_FACTORS, numbers_sql
        )
    )
    return evaluate_rules(
        features_df,
        learn_rules(features_df.filter("data_split = 'train'"), RECIPE_FACTORS),
    )
