"""Parser for gauge files: tab- or space-delimited UTF-16 text with ragged rows of name-value pairs.

Spark's CSV reader cannot detect the delimiter per file or preserve the length of ragged rows, and
``decode`` fails the job on the first corrupt file. A single Arrow UDF therefore decodes and splits
the files. All later steps use built-in expressions, and nothing in this module shuffles.
"""

import csv
import io
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.paths import is_gauge_file, lot_id_from_path, panel_id_from_path
from lotlens.functions.text import parse_decimal
from lotlens.plant import DISTANCE_PREFIX, DISTANCE_SCALE
from lotlens.sources.stages import quarantine
from lotlens.sources.tables import PlantTables
from lotlens.workspace import materialize, new_temp_path

# Pickle the helpers below by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate delimiters, in detection order.
DELIMITERS = {"tab": "\t", "space": " "}

_BYTE_ORDER_MARKS = (b"\xff\xfe", b"\xfe\xff")
_SPLIT_FILE_SCHEMA = (
    "struct<problem: string, delimiter: string, rows: array<array<string>>>"
)
_HAS_PAIRS_SQL = "array_size(fields) IN (2, 4)"
# Splitting uses many times the input size in memory, so each batch is processed in chunks of about this size.
_CHUNK_BYTES = 1 << 18


def _read_rows(text: str, delimiter: str):
    return csv.reader(io.StringIO(text), delimiter=DELIMITERS[delimiter])


def _decode(content: bytes | None) -> tuple[str | None, str | None, str | None]:
    """Return ``(error, None, None)``, or ``(None, delimiter, text)`` with normalized line endings on success."""
    if content is None:
        return "other_name", None, None
    if content in (b"", *_BYTE_ORDER_MARKS):
        return "empty", None, None
    if not content.startswith(_BYTE_ORDER_MARKS):
        return "no_bom", None, None
    try:
        text = content.decode("utf-16").replace("\r\n", "\n").replace("\r", "\n")
    except UnicodeDecodeError:
        return "bad_utf16", None, None
    delimiter = next(
        (name for name in DELIMITERS if len(next(_read_rows(text, name))) >= 2), None
    )
    return (None, delimiter, text) if delimiter else ("no_delimiter", None, None)


def _split_batch(contents: pa.Array) -> pa.Array:
    """Split a batch of files with Arrow kernels, falling back to ``csv`` for the few that contain quotes."""
    csv.field_size_limit(2**31 - 1)
    decoded_files = [_decode(content) for content in contents.to_pylist()]
    errors, delimiters, texts = (
        pa.array([file[i] for file in decoded_files], pa.string()) for i in range(3)
    )

    rows = pa.array(
        [
            list(_read_rows(text, delimiter)) if text and '"' in text else None
            for _, delimiter, text in decoded_files
        ],
        pa.list_(pa.list_(pa.string())),
    )
    for name, separator in DELIMITERS.items():
        lines = pc.split_pattern(
            pc.if_else(pc.equal(delimiters, name), texts, None), "\n"
        )
        fields = pc.split_pattern(
            pc.if_else(pc.equal(lines.values, ""), None, lines.values), separator
        )
        rows = pc.coalesce(
            rows, pa.ListArray.from_arrays(lines.offsets, fields, mask=lines.is_null())
        )
    return pa.StructArray.from_arrays(
        [errors, delimiters, rows], ["problem", "delimiter", "rows"]
    )


def _split_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for contents in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(contents).fill_null(0).to_numpy(), dtype=np.int64
        )
        _, chunk_starts = np.unique(cumulative_bytes // _CHUNK_BYTES, return_index=True)
        for start, end in pairwise([*chunk_starts.tolist(), len(contents)]):
            yield _split_batch(contents[start:end])


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``status``, ``delimiter``, ``rows``, ``lot_id`` and ``material_id``.

    ``status`` is ``ok`` or the first applicable rejection reason: ``other_name``, ``empty``,
    ``no_bom``, ``bad_utf16``, ``no_delimiter`` or ``no_pairs``. ``rows`` holds each row's fields;
    empty lines keep their position but have no fields.
    """
    parsed = F.arrow_udf(_split_in_chunks, _SPLIT_FILE_SCHEMA)(
        F.when(is_gauge_file("file_path"), F.col("file_bytes"))
    )
    status = F.expr(
        f"coalesce(problem, if(exists(rows, fields -> {_HAS_PAIRS_SQL}), 'ok', 'no_pairs'))"
    )
    # Wrap the UDF in a generator so it is evaluated once, however many downstream filters reference its result.
    return (
        files_df.select("*", F.inline(F.array(parsed)))
        .withColumns(
            {
                "status": status,
                "lot_id": lot_id_from_path("file_path"),
                "material_id": panel_id_from_path("file_path"),
            }
        )
        .drop("file_bytes", "problem")
    )


def _parse_distance(value_text: Column) -> Column:
    return parse_decimal(value_text) * DISTANCE_SCALE


def _is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def explode_rows(split: DataFrame) -> DataFrame:
    """Explode the split files into one row per non-empty row, with its 1-based ``row_no`` and its ``fields``."""
    exploded_df = split.selectExpr("*", "posexplode(rows) AS (row_no, fields)").drop(
        "rows"
    )
    return exploded_df.filter("array_size(fields) > 0").withColumn(
        "row_no", F.col("row_no") + 1
    )


def explode_pairs(split: DataFrame) -> DataFrame:
    """Explode the split files into one row per name-value pair, with its parsed ``distance``."""
    unpivot_sql = "stack(2, 1, fields[0], fields[1], 2, get(fields, 2), get(fields, 3)) AS (pair_no, point_name, value_text)"
    pairs_df = (
        explode_rows(split)
        .filter(_HAS_PAIRS_SQL)
        .selectExpr("*", unpivot_sql)
        .filter("point_name IS NOT NULL")
        .drop("fields")
    )
    distance = F.when(
        F.col("point_name").startswith(DISTANCE_PREFIX),
        _parse_distance(F.col("value_text")),
    )
    parsed_df = pairs_df.withColumn("distance", F.explode(F.array(distance)))
    return parsed_df.withColumn(
        "distance", F.when(_is_finite(F.col("distance")), F.col("distance"))
    )


def first_pair_value(name: str) -> Column:
    """Return the value of the first pair named ``name`` in a split file."""
    valid_rows = F.expr(f"filter(rows, fields -> {_HAS_PAIRS_SQL})")
    pairs = F.flatten(
        F.transform(
            valid_rows,
            lambda fields: F.array(F.slice(fields, 1, 2), F.slice(fields, 3, 2)),
        )
    )
    return F.get(F.filter(pairs, lambda pair: F.get(pair, 0) == name), 0)[1]


def parse_distances(split: DataFrame) -> DataFrame:
    """Replace ``rows`` with a ``distances`` array and ``n_bad``, the count of unparseable or non-finite points."""

    def extract_distance_values(name_index: int) -> Column:
        is_distance_sql = f"{_HAS_PAIRS_SQL} AND startswith(get(fields, {name_index}), '{DISTANCE_PREFIX}')"
        return F.expr(
            f"transform(filter(rows, fields -> {is_distance_sql}), fields -> fields[{name_index + 1}])"
        )

    points = F.transform(
        F.concat(extract_distance_values(0), extract_distance_values(2)),
        _parse_distance,
    )
    return (
        split.withColumn("_points", F.explode(F.array(points)))
        .withColumn("distances", F.filter("_points", _is_finite))
        .withColumn(
            "n_bad", F.expr("bigint(array_size(_points) - array_size(distances))")
        )
        .drop("rows", "_points")
    )


def rejected_files(status_df: DataFrame) -> DataFrame:
    """Return the path and rejection ``reason`` of every file whose ``status`` is not ``ok``."""
    return status_df.filter("status != 'ok'").selectExpr(
        "file_path", "status AS reason"
    )


def measurement_file_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of every file in the gauge folder, and quarantine the invalid ones."""
    status_df = materialize(
        split_files(PlantTables(spark, data_dir).gauge_files()).selectExpr(
            "file_path",
            "status",
            "delimiter",
            "bigint(array_size(filter(rows, fields -> array_size(fields) > 0))) AS n_rows",
            f"bigint(array_size(filter(rows, fields -> {_HAS_PAIRS_SQL}))) AS n_usable",
        )
    )
    quarantine(
        rejected_files(status_df),
        f"{output_dir or new_temp_path(spark, 'file-check')}/rejected_files",
    )
    return status_df


def measurement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all readable gauge files, split on each file's detected delimiter."""
    return explode_rows(split_files(PlantTables(spark, data_dir).gauge_files())).select(
        "file_path", "row_no", "fields"
    )


def measurement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name-value pairs of all gauge files, with distances in micrometres."""
    pairs_df = explode_pairs(split_files(PlantTables(spark, data_dir).gauge_files()))
    return pairs_df.select(
        "file_path", "row_no", "pair_no", "point_name", "value_text", "distance"
    )
