"""Full revision history of the manually entered product attributes.

The product table is append-only, with one row per lot and revision. Readers use each lot's highest revision.
A partially written revision is therefore valid on its own, and reapplying it appends only the missing rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.operators.columns import conform_to_schema, require_columns
from lotlens.plant import PRODUCT_ATTRIBUTES
from lotlens.sources import filesystem
from lotlens.sources.stages import require_replaceable
from lotlens.sources.tables import (
    VERSIONS_MARKER,
    PRODUCT_COLUMNS,
    latest_revisions,
    read_revisions,
)
from lotlens.workspace import stage, staging_scope


class RevisionConflictError(ValueError):
    """Raised when a revision has a null ``lot_id`` or conflicting attributes for the same lot."""


def attributes() -> Column:
    """Return the product attributes as a struct, for exact, null-safe comparison of all fields."""
    return F.struct(*PRODUCT_ATTRIBUTES)


def build_product_versions(revisions_df: DataFrame) -> DataFrame:
    """Return SCD Type 2 history: one row per lot and version, valid from ``revision`` until ``next_revision``, if any.

    A revision with the same attributes as the lot's previous revision does not start a new version.
    """
    lot_window = Window.partitionBy("lot_id").orderBy("revision")
    is_changed = ~attributes().eqNullSafe(F.lag(attributes()).over(lot_window))
    versions_df = revisions_df.withColumn("begins", is_changed).filter("begins")
    next_revision = F.lead("revision").over(lot_window).alias("next_revision")
    return versions_df.select("lot_id", "revision", next_revision, *PRODUCT_ATTRIBUTES)


@dataclass(frozen=True)
class ProductStore:
    """Manages the product table in the input folder ``data_dir``. Jobs read its current rows via ``PlantTables``."""

    spark: SparkSession
    data_dir: str

    def revise(self, products_df: DataFrame, revision: int | None = None) -> int:
        """Store ``products_df`` as a revision and return the number of rows appended. Omitted lots are unchanged.

        Numbered revisions are idempotent and may arrive out of order. If ``revision`` is omitted, rows that
        differ from the current ones become the next revision. A revision that conflicts with itself, or with
        rows stored under its number, is rejected entirely. Revisions must not be applied concurrently.
        """
        require_columns(products_df, PRODUCT_COLUMNS, "the revision")
        require_replaceable(self.spark, self._path)
        if revision is not None and revision < 1:
            raise ValueError("revisions count from 1")
        incoming_df = products_df.select(
            *[
                F.col(name).cast(dtype).alias(name)
                for name, dtype in PRODUCT_COLUMNS.items()
            ]
        )
        revisions_df = self._revisions()
        is_numbered = revision is not None
        stored_df = (
            revisions_df.filter(F.col("revision") == revision)
            if is_numbered
            else latest_revisions(revisions_df)
        )
        revision = (
            revision
            or revisions_df.selectExpr("zeroifnull(max(revision)) + 1").first()[0]
        )

        with staging_scope(self.spark):
            joined_df = incoming_df.distinct().join(
                stored_df.select("lot_id", attributes().alias("known")),
                "lot_id",
                "left",
            )
            is_duplicate_key = F.count("*").over(Window.partitionBy("lot_id")) > 1
            is_new = ~attributes().eqNullSafe(F.col("known"))
            flagged_df = stage(
                joined_df.withColumns(
                    {"is_new": is_new, "is_doubled": is_duplicate_key}
                )
            )
            conflict_sql = f"lot_id IS NULL OR is_doubled OR {is_numbered} AND is_new AND known IS NOT NULL"
            agg_exprs = (
                "count_if(is_new)",
                f"count_if({conflict_sql})",
                f"min(lot_id) FILTER (WHERE {conflict_sql})",
            )
            n_new, n_conflicts, example_lot = flagged_df.selectExpr(*agg_exprs).first()
            if n_conflicts:
                raise RevisionConflictError(
                    f"revision {revision} has {n_conflicts} doubtful row(s), as for {example_lot}"
                )
            if n_new and self._is_stored():
                filesystem.touch(self.spark, f"{self._path}/{VERSIONS_MARKER}")
            if n_new or not self._is_stored():
                new_df = flagged_df.filter("is_new").select(
                    *PRODUCT_COLUMNS, F.lit(revision).cast("int").alias("revision")
                )
                new_df.write.parquet(self._path, mode="append")
        return n_new

    def current(self) -> DataFrame:
        """Return one row per lot, with the attributes of its highest revision."""
        return latest_revisions(self._revisions())

    def versions(self) -> DataFrame:
        """Return the version history of all stored revisions. See :func:`build_product_versions`."""
        return build_product_versions(self._revisions())

    @property
    def _path(self) -> str:
        return f"{self.data_dir}/lot_products.parquet"

    def _is_stored(self) -> bool:
        return not filesystem.contains_only(self.spark, self._path, "{_*,.*}")

    def _revisions(self) -> DataFrame:
        if self._is_stored():
            return read_revisions(self.spark, self._path)
        return conform_to_schema(
            self.spark.range(0), {**PRODUCT_COLUMNS, "revision": "int"}
        )
