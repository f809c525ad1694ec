"""Builders for small test inputs. All lots, panels, readings and corrupt files are synthetic."""

import io
import random
import uuid
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from lotlens.plant import MONITOR_PANEL, PROCESS_OPERATIONS

TEXT = pa.string()
TIME = pa.timestamp("us")
NUMBER = pa.float64()

LOG_SENSORS = {
    "lamination": ["press_mpa", "temp_c", "vacuum_hpa", "spare"],
    "precure": ["temp_c", "humid_pct"],
    "desmear": ["conc_gl", "temp_c", "speed_mmin", "flow_lmin", "spare"],
    "electroless": ["ph", "temp_c", "conc_gl"],
    "circuit": ["scale_ppm", "dose_mj", "temp_c"],
    "plating": ["current_a", "volt_v", "temp_c", "flow_lmin", "conc_gl"],
    "strip": ["press_mpa", "temp_c", "speed_mmin"],
}


def _log_schema(process):
    unit_fields = (
        {"unit_name": TEXT}
        if process == "precure"
        else {"unit_name": TEXT, "log_num": pa.int32()}
    )
    return pa.schema(
        dict.fromkeys(["material_id", "eqp_id", "openo", "recipe_code"], TEXT)
        | unit_fields
        | dict.fromkeys(["st_time", "end_time", "measured_dt"], TIME)
        | dict.fromkeys(LOG_SENSORS[process], NUMBER)
        | {"alarm_text": TEXT}
    )


_FILE_SCHEMA = pa.schema(
    {"file_path": TEXT, "modified_at": TIME, "file_bytes": pa.binary()}
)
SCHEMAS = {f"log_{process}": _log_schema(process) for process in LOG_SENSORS} | {
    "measurement_files": _FILE_SCHEMA,
    "history_workbooks": _FILE_SCHEMA,
    "operation_history": pa.schema(
        {
            "entry_no": pa.int64(),
            "lot_id": TEXT,
            "entry_date": pa.date32(),
            "entry_time": TEXT,
            "kind": TEXT,
        }
        | {"op_no": pa.int32(), "process_name": TEXT, "remark": TEXT}
    ),
    "lot_products": pa.schema(
        dict.fromkeys(["lot_id", "product_size", "sheet_size"], TEXT)
        | dict.fromkeys(["pieces_per_panel", "parts_per_piece"], pa.int64())
        | dict.fromkeys(
            [
                "mounting",
                "film_material",
                "precure_recipe",
                "desmear_recipe",
                "seed_etch_recipe",
            ],
            TEXT,
        )
    ),
    "requested_panels": pa.schema({"material_id": TEXT, "lot_id": TEXT}),
}


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of input table ``table_name``; columns omitted from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), schema_ddl(table_name)
    )


def schema_ddl(table_name):
    ddl_types = {
        TIME: "timestamp_ntz",
        pa.int32(): "int",
        pa.int64(): "bigint",
        pa.date32(): "date",
    }
    return ", ".join(
        f"{field.name} {ddl_types.get(field.type, field.type)}"
        for field in SCHEMAS[table_name]
    )


def write_plant_tables(folder, **tables):
    """Write all input tables to ``folder``; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def spark_only_uri(spark, folder):
    """Return a ViewFS URI for ``folder`` that only Spark can resolve."""
    mount_table = f"plant{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mount", folder.parent.as_uri()
    )
    return f"viewfs://{mount_table}/mount/{folder.name}"


def at(time_of_day, day="2024-01-24"):
    return datetime.fromisoformat(f"{day} {time_of_day}")


def run(panel, unit, start, **values):
    """Build a log row. ``start`` is a timestamp, a time-of-day string or None."""
    start = at(start) if isinstance(start, str) else start
    return {
        "material_id": panel,
        "unit_name": unit,
        "log_num": 1,
        "eqp_id": "M1",
        "st_time": start,
    } | values


def entries(*rows):
    """Build sequentially numbered history rows from ``(lot, kind, operation, timestamp)`` tuples."""
    return [
        {"entry_no": entry_no, "lot_id": lot, "kind": kind, "op_no": op_no}
        | {"entry_date": timestamp.date(), "entry_time": timestamp.strftime("%H:%M:%S")}
        for entry_no, (lot, kind, op_no, timestamp) in enumerate(rows)
    ]


def gauge_file(path, content, modified_at=at("12:00"), encoding="utf-16-le"):
    """Build a gauge file row. Text is encoded with a byte-order mark; bytes are used unchanged."""
    content = (
        ("\ufeff" + content).encode(encoding) if isinstance(content, str) else content
    )
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def gauge_text(distances_um):
    return "単位\tmm\r\n" + "".join(
        f"距離{i}\t{value / 1000:.6f}\r\n"
        for i, value in enumerate(distances_um, start=1)
    )


def sheet_xml(rows):
    """Build worksheet row XML with inline strings from lists of strings, numbers and None."""

    def cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(cell_xml(f"{column}{row_no}", value) for column, value in zip("ABCDEFGH", row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )


def workbook(sheets, shared_strings=""):
    """Build XLSX bytes from each sheet's row XML. Sheet files in the archive are numbered in reverse order."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    parts = {}
    for index, (name, rows_xml) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="{target}"/>'
        parts[target] = (
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    parts["workbook.xml"] = (
        f'<workbook {main_ns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["sharedStrings.xml"] = f"<sst {main_ns}>{shared_strings}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


_UNITS = {
    "lamination": ["VAC", "PRESS"],
    "desmear": ["SWELL", "ETCH", "MANUAL"],
    "circuit": ["EXPO.A", "DEV 1", "it's `odd`"],
    "strip": ["水洗", 'a,"b"'],
}
_DAYS = [
    "2023-09-30",
    "2023-10-01",
    "2023-10-28",
    "2023-10-29",
    "2023-12-31",
    "2024-01-01",
    "2024-01-25",
    "2024-01-26",
]
_TIMES_OF_DAY = ["00:00", "00:05", "00:35", "02:30", "02:35", "03:00", "23:30", "23:55"]


def make_edge_case_tables(seed=7):
    """Generate the input tables from low-cardinality values so that ties, boundaries, nulls and duplicates are frequent."""
    rng = random.Random(seed)
    lots = [f"LT0000000{index}" for index in range(7)]
    panels = [lot + serial for lot in lots for serial in ("0001", "0002", "O'03")] + [
        MONITOR_PANEL
    ] * 10

    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    def random_timestamp():
        return at(rng.choice(_TIMES_OF_DAY), rng.choice(_DAYS))

    def make_log_row(process):
        panel = rng.choice(panels)
        start = random_timestamp() + maybe_replace(
            timedelta(0), timedelta(microseconds=1)
        )
        end = start + timedelta(minutes=rng.choice([-5, 0, 5, 30, 3000]))
        row = {
            "material_id": maybe_replace(
                panel + " " * rng.randrange(3),
                f"\t{panel}\u3000",
                panel.lower(),
                " ",
                None,
            ),
            "eqp_id": maybe_replace("M1", "M2", "M/3", None),
            "recipe_code": maybe_replace("r1", "r2", None),
            "unit_name": maybe_replace(rng.choice(_UNITS.get(process, ["CELL"])), None),
            "log_num": maybe_replace(1, 2, None),
            "st_time": maybe_replace(start, None),
            "end_time": maybe_replace(end, None),
            "measured_dt": maybe_replace(
                end + timedelta(minutes=rng.choice([1, 60, 61])), None
            ),
            "alarm_text": maybe_replace(
                None, "", ' E1 "door", open\r\nW2 要交換 ', "E1 \U0001f6a8\r", "\\"
            ),
        }
        edge_case_readings = (None, float("nan"), float("-inf"), -0.0, 40.0)
        return row | {
            sensor: maybe_replace(rng.choice([0.0, 1.5, 2.25]), *edge_case_readings)
            for sensor in LOG_SENSORS[process]
        }

    def make_measurement_file(index):
        panel = rng.choice(panels[2:])
        distances = [
            maybe_replace(rng.randrange(20, 90) / 10, 13.5, 30.0)
            for _ in range(rng.choice([0, 1, 3, 7, 13]))
        ]
        text = maybe_replace(
            gauge_text(distances),
            gauge_text([5.1] * 3),
            gauge_text([5.1] * 3) + '"距離 9"\t"-\n-"',
            "a\tb\tc",
        )
        text += rng.choice(["", "\n測定機\tVM1", "\n角度\t90\t測定機\tVM2"])
        text = maybe_replace(text, text.replace("\t", " "))
        content = maybe_replace(
            text, b"", text.encode(), "title\n" + text, b"\xff\xfea"
        )
        file_name = maybe_replace("F_{}.csv", "f_{}.csv", "F{}.csv.bak").format(
            panel[10:]
        )
        return gauge_file(
            f"{panel[:10]}/try {index}/{file_name}",
            content,
            random_timestamp(),
            maybe_replace("utf-16-le", "utf-16-be"),
        )

    def make_event():
        kind = maybe_replace(
            rng.choice(["OPST", "COMP"] * 3 + ["HOLD", "RLSE"]), "opst", "COMP ", None
        )
        op_no = maybe_replace(
            rng.choice([10, 20, 85, 200, 210, *PROCESS_OPERATIONS.values()]), None
        )
        return rng.choice(panels[3:])[:10], kind, op_no, random_timestamp()

    def inject_entry_errors(entry):
        return entry | {
            "entry_date": maybe_replace(entry["entry_date"], None),
            "entry_time": maybe_replace(
                entry["entry_time"],
                "0:5:0",
                "08:30",
                "24:00:00",
                "8:05:03\n",
                "８:05:03",
                None,
            ),
            "process_name": rng.choice(["洗浄", "洗浄 ", "ｚ", "\U00020bb7", None]),
        }

    def make_product(lot):
        text_fields = {
            "film_material": rng.choice(["film-a", "FILM-A", None]),
            "mounting": rng.choice(["", 'top, "x"\ny']),
        }
        size = rng.choice(["8x43", "8x43", "9x30", None])
        return {
            "lot_id": lot,
            "product_size": size,
            "pieces_per_panel": 6,
        } | text_fields

    tables = {}
    for process in LOG_SENSORS:
        rows = [make_log_row(process) for _ in range(260)]
        tables[f"log_{process}"] = (
            rows + rows[:25] + [row | {"recipe_code": "r9"} for row in rows[20:30]]
        )
    return tables | {
        "measurement_files": [make_measurement_file(index) for index in range(110)],
        "operation_history": [
            inject_entry_errors(entry)
            for entry in entries(*[make_event() for _ in range(450)])
        ],
        "lot_products": [make_product(lot) for lot in [*lots[:-1], "NEVER00000"]],
        "requested_panels": [
            {"material_id": panel, "lot_id": panel[:10]}
            for panel in panels[:5] + panels[7:]
        ],
    }
