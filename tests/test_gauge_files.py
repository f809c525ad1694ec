"""Tests for gauge file processing, from raw bytes to Cpk. All files, including the corrupt ones, are synthetic."""

import random

import pyarrow as pa
import pytest

from lotlens.plans.capability import (
    InvalidDistanceError,
    file_capability,
    compute_panel_capability,
    score_files,
    summarise_files,
)
from lotlens.sources import gauge_files
from lotlens.sources.gauge_files import explode_pairs, explode_rows, split_files
from tests.builders import make_input_df, gauge_file, gauge_text
from tests.compare import collect_sorted_rows


def files(spark, contents):
    return make_input_df(
        spark,
        "measurement_files",
        [gauge_file(path, content) for path, content in contents.items()],
    )


def test_file_capability_matches_worked_examples(spark):
    contents = {
        "L/a/F_0001.csv": "unit\tmm\r\n距離1\t0.004\t距離2\t0.005\r\n距離3\t0.006\r\n距離4\t0.9\t",
        "L/a/b/F_0002.csv": 'unit mm\r\n距離1 0.002 距離2 0.004\r\n"距離 3" 0.006 距離4 0.008',
        "L/F_0003.csv": "unit\tmm\r\n距離1\t0.014\r\n距離2\t0.016",
        "L/F_0004.csv": "unit\tmm\r\n距離1\t0.005\tangle\t90\r\n距離2\t---\t基準間距離\t180",
        "L/F_0005.csv": "unit\tmm\r\n距離1\t0.0051\t距離2\t0.0051\r\n距離3\t0.0051",
        "L/F_0006.csv": "unit\tmm\r\nangle\t90\tnote\tok",
        "L/again/F_0006.csv": "距離1\t1e308",
    }
    capability_df = file_capability(summarise_files(files(spark, contents)))
    assert collect_sorted_rows(
        capability_df, "material_id", "n", "n_bad", "mean", "stddev", "cpk"
    ) == [
        ("L0001", 3, 0, 5.0, 1.0, 2.83),
        ("L0002", 4, 0, 5.0, 2.58, 1.1),
        ("L0003", 2, 0, 15.0, 1.41, -0.35),
        ("L0004", 1, 1, 5.0, None, None),
        ("L0005", 3, 0, 5.1, 0.0, None),
        ("L0006", 0, 0, None, None, None),
        ("L0006", 0, 1, None, None, None),
    ]


def test_invalid_files_are_quarantined_with_first_failure_reason(spark, tmp_path):
    valid_bytes = "\ufeffa\tb".encode("utf-16-le")
    cases = {
        "L/G_0001.csv": (b"", "other_name"),
        "L/F_0002.csv": (b"", "empty"),
        "L/F_0003.csv": (b"\xfe\xff", "empty"),
        "L/F_0004.csv": (b"a\tb", "no_bom"),
        "L/F_0005.csv": (valid_bytes[:-1], "bad_utf16"),
        "L/F_0006.csv": (valid_bytes + b"\x00\xd8", "bad_utf16"),
        "L/F_0007.csv": ("title\na\tb", "no_delimiter"),
        "L/F_0008.csv": ("\na\tb", "no_delimiter"),
        "L/F_0009.csv": ('"a\tb c"', "no_delimiter"),
        "L/F_0010.csv": ("a\tb\tc\nd e", "no_pairs"),
    }
    contents = {path: content for path, (content, _) in cases.items()} | {
        "L/F_0011.csv": valid_bytes
    }
    assert collect_sorted_rows(
        score_files(files(spark, contents), str(tmp_path)), "material_id"
    ) == [("L0011",)]
    assert dict(collect_sorted_rows(spark.read.parquet(str(tmp_path)))) == {
        path: reason for path, (_, reason) in cases.items()
    }


def test_strict_mode_raises_with_file_path_on_invalid_distance(spark, tmp_path):
    assert (
        score_files(
            files(spark, {"L/F_0001.csv": "note\tabc"}), str(tmp_path), strict=True
        ).count()
        == 1
    )
    with pytest.raises(InvalidDistanceError, match="L/F_0002.csv"):
        score_files(
            files(spark, {"L/F_0002.csv": "距離1\tabc"}), str(tmp_path), strict=True
        )


def reference_split_rows(text, delimiter):
    rows, fields, field, state = [], [], "", "new row"
    for character in text.replace("\r\n", "\n").replace("\r", "\n"):
        if state == "quoted":
            field, state = (
                (field, "closed") if character == '"' else (field + character, state)
            )
        elif character == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif character == delimiter:
            fields = [*fields, field]
            field = ""
            state = "new field"
        elif character == "\n":
            rows.append([] if state == "new row" else [*fields, field])
            fields, field, state = [], "", "new row"
        else:
            field, state = field + character, "plain"
    return rows if state == "new row" else [*rows, [*fields, field]]


def test_split_files_matches_reference_parser_on_random_text(spark):
    rng = random.Random(5)
    characters = [
        "a",
        "距",
        "\U00020bb7",
        "\t",
        "\t",
        " ",
        "\n",
        "\r",
        "\r\n",
        "\0",
        "\u2028",
        "\ufeff",
        "\\",
        '"',
        '"',
    ]
    rows, expected = [], []
    for file_no in range(1500):
        text = "".join(
            rng.choices(characters[: rng.choice([-2, None])], k=rng.randrange(1, 25))
        )
        path = f"L/F{file_no:04d}.csv"
        rows.append(
            gauge_file(path, text, encoding=rng.choice(["utf-16-le", "utf-16-be"]))
        )
        splits = [
            split
            for delimiter in "\t "
            if len((split := reference_split_rows(text, delimiter))[0]) > 1
        ]
        expected += [
            (path, i, fields)
            for split in splits[:1]
            for i, fields in enumerate(split, start=1)
            if fields
        ]
    actual_df = explode_rows(
        split_files(make_input_df(spark, "measurement_files", rows))
    )
    assert collect_sorted_rows(actual_df, "file_path", "row_no", "fields") == expected


def test_explode_pairs_preserves_empty_and_very_long_fields(spark):
    note = "line\n" * 60_000
    pairs_df = explode_pairs(
        split_files(
            files(
                spark, {"L/F_0001.csv": f'\t\n\nnote\t"{note}"\t距離1\t.002\nx\ty\tz'}
            )
        )
    )
    assert collect_sorted_rows(
        pairs_df, "row_no", "pair_no", "point_name", "value_text", "distance"
    ) == [
        (1, 1, "", "", None),
        (3, 1, "note", note, None),
        (3, 2, "距離1", ".002", 2.0),
    ]


def test_cpk_is_invariant_to_file_split_and_unit_scale(spark):
    values = [4.0, 5.5, 6.0, 7.25, 9.0]
    single_file = {"L/F_0001.csv": gauge_text(values)}
    doubled = [2 * value for value in values]
    multiple_files = {
        f"L/{i}/F_0001.csv": gauge_text(part)
        for i, part in enumerate([doubled[:1], [], doubled[1:]])
    }
    [baseline] = compute_panel_capability(files(spark, single_file)).collect()
    [actual] = compute_panel_capability(
        files(spark, multiple_files), limit=27
    ).collect()
    assert (actual.n_files, actual.n, actual.cpk) == (2, 5, pytest.approx(baseline.cpk))


def test_large_batch_is_parsed_in_small_chunks_with_identical_rows():
    typical_file, large_file = (
        gauge_file("", gauge_text([5] * n_points))["file_bytes"]
        for n_points in (40, 20_000)
    )
    batch = pa.array(
        [large_file, *[typical_file, None, b"", typical_file[:-1]] * 2_500], pa.binary()
    )
    chunks = list(gauge_files._split_in_chunks(iter([batch, batch[:0], batch[2:3]])))
    assert pa.concat_arrays(chunks).equals(
        gauge_files._split_batch(pa.concat_arrays([batch, batch[2:3]]))
    )
    assert max(map(len, chunks)) < len(batch) / 10
