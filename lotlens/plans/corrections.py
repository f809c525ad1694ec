"""Apply product attribute corrections to the stored result tables, rewriting only the affected lots."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.functions.text import quoted
from lotlens.operators.columns import union_tables
from lotlens.operators.joins import find_hot_key_hashes, lookup_join
from lotlens.plans.assemble import combine, enrich, stage_tables
from lotlens.plant import HISTORY_CUTOFF, PRODUCT_ATTRIBUTES, UPPER_LIMIT
from lotlens.sources import filesystem
from lotlens.sources.products import attributes
from lotlens.sources.stages import table_path
from lotlens.sources.tables import PRODUCT_COLUMNS, PlantTables
from lotlens.sources.versioned import VersionedTable
from lotlens.workspace import map_concurrently, get_shared_folder, stage, staging_scope

logger = logging.getLogger(__name__)

_PRODUCT_SCHEMA = ", ".join(map(" ".join, PRODUCT_COLUMNS.items()))


class ResultStore:
    """Versioned storage in ``folder`` for the context, enriched and combined tables, with per-lot upserts.

    A correction rewrites the attribute columns of the affected lots without reading any logs or gauge
    files. It commits by recording the applied attributes last, which makes the change visible in all
    tables atomically. An interrupted correction has no visible effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.carried = VersionedTable(spark, f"{folder}/carried_attributes", ["lot_id"])

    def exists(self) -> bool:
        """Return whether :meth:`build` has completed."""
        return self.carried.has(0)

    def build(
        self,
        plant: PlantTables,
        products_df: DataFrame,
        limit: float = UPPER_LIMIT,
        cutoff: date = HISTORY_CUTOFF,
        history_df: DataFrame | None = None,
    ) -> None:
        """Compute and store the result tables for all lots in ``plant``, using the attributes in ``products_df``.

        Wait times are derived from ``history_df``, which defaults to the plant's history table.
        """
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds result tables")
        with staging_scope(self.spark), filesystem.temporary_folder(
            self.spark, get_shared_folder(self.spark)
        ) as staging_dir:
            wide_tables, context_df = stage_tables(
                plant, staging_dir, limit, cutoff, products_df, history_df
            )
            hot_key_hashes = find_hot_key_hashes(context_df, ["material_id"])
            tables = {
                table_path("enriched", name): enrich(
                    wide_df, context_df, hot_key_hashes
                )
                for name, wide_df in wide_tables.items()
            }
            tables = {
                "combined": combine(wide_tables, context_df),
                **tables,
                "context": context_df,
            }
            map_concurrently(
                self.spark,
                lambda name: self._table(name).write(0, tables[name]),
                tables,
            )
            self.carried.write(0, context_df.select(*PRODUCT_COLUMNS).distinct())

    def correct(self, products_df: DataFrame) -> int:
        """Update the tables with the attributes in ``products_df`` and return the number of changed lots.

        Nothing is written if no lot changed. Lots missing from ``products_df`` get null attributes.
        """
        version = self._version() + 1
        with staging_scope(self.spark):
            stored_df = self.carried.read(StructType.fromDDL(_PRODUCT_SCHEMA)).select(
                "lot_id", attributes().alias("carried")
            )
            joined_df = stored_df.join(
                products_df.select(*PRODUCT_COLUMNS), "lot_id", "left"
            )
            changed_df = stage(
                joined_df.filter(attributes() != F.col("carried")).drop("carried")
            )

            def upsert_changed_lots(name: str) -> None:
                table = self._table(name)
                existing_df = table.read_for(
                    changed_df, self._schemas[name], before=version, exact=False
                )
                corrected_df = lookup_join(
                    existing_df.drop(*PRODUCT_ATTRIBUTES),
                    changed_df,
                    ["lot_id"],
                    "inner",
                )
                table.write(
                    version, corrected_df.selectExpr(*map(quoted, existing_df.columns))
                )

            if n_lots := changed_df.count():
                map_concurrently(self.spark, upsert_changed_lots, self._schemas)
                self.carried.write(version, changed_df)
                logger.info(
                    "corrected the product attributes of %d lot(s) in %s",
                    n_lots,
                    self.folder,
                )
        return n_lots

    def read(self) -> dict[str, DataFrame]:
        """Return the ``context``, ``enriched/<process>`` and ``combined`` tables at the latest committed version."""
        next_version = self._version() + 1
        return {
            name: self._table(name).read(schema, next_version)
            for name, schema in self._schemas.items()
        }

    def _version(self) -> int:
        if not self.exists():
            raise FileNotFoundError(f"{self.folder} holds no result tables yet")
        return self.carried.last_version()

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        processes = filesystem.list_subfolders(self.spark, f"{self.folder}/enriched")
        table_names = [
            "combined",
            *[table_path("enriched", process) for process in processes],
            "context",
        ]
        return map_concurrently(
            self.spark, lambda name: self._table(name).schema(0), table_names
        )

    def _table(self, name: str) -> VersionedTable:
        path = f"{self.folder}/{name}"
        return VersionedTable(
            self.spark,
            path,
            ["lot_id", "file_path"],
            cluster_by="lot_id",
            rebalance=False,
        )


def count_version_usage(
    versions_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``n_rows``, the number of rows in ``tables`` that use each product version. Superseded versions get 0."""
    unioned_df = union_tables(
        {name: df.select(*PRODUCT_COLUMNS) for name, df in tables.items()}
    )
    counts_df = unioned_df.groupBy(*PRODUCT_COLUMNS).agg(F.count("*").alias("n_rows"))
    joined_df = lookup_join(versions_df, counts_df, list(PRODUCT_COLUMNS), salt=False)
    return joined_df.withColumn(
        "n_rows", F.expr("if(next_revision IS NULL, zeroifnull(n_rows), 0L)")
    )
