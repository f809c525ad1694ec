import pytest
from lotlens.plans.runs import first_runs
from lotlens.sources.stages import write_table
from tests.builders import make_input_df, run
from tests.compare import collect_sorted_rows

LOG = [
    run("P1", "A", "08:10", temp_c=51),
    run("P1", "A", "08:00", temp_c=50),
    run("P1", "A", "08:00", temp_c=50, conc_gl=float("nan")),
    run("P1", "A", "08:00", temp_c=50, recipe_code="r2"),
    run("P1", "B", "09:30", temp_c=61, conc_gl=2.5),
    run("P1  ", "B", "09:00", temp_c=60),
    run("P2", "A", None, temp_c=53),
    run("\u3000P2", "A", "08:05", temp_c=52),
    run("P2", "B", "09:05", temp_c=62, conc_gl=2.0),
    run("P9", "A", "08:00", temp_c=99, spare=1.0),
    run("p1", "A", "07:00", temp_c=98),
    run(None, "A", "07:00", temp_c=97),
]


@pytest.fixture
def log(spark):
    return make_input_df(spark, "log_desmear", LOG)


@pytest.fixture
def panels(spark):
    return make_input_df(
        spark,
        "requested_panels",
        [{"material_id": panel} for panel in ("P1", "P1", "P2", "P3")],
    )


def test_unit_labels_render_null_parts_as_nan(spark):
    rows = [run("P1", "A", None, log_num=None), run("P1", None, None, log_num=2)]
    assert collect_sorted_rows(
        first_runs(make_input_df(spark, "log_desmear", rows)), "unit"
    ) == [("A_nan",), ("nan_2",)]
    assert collect_sorted_rows(
        first_runs(make_input_df(spark, "log_precure", rows)), "unit"
    ) == [("A",), ("nan",)]
