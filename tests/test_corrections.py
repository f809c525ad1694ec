"""Tests for product attribute revisions and their propagation to the stored result tables."""

import pyarrow.parquet as pq
import pytest
from lotlens.sources.products import ProductStore, RevisionConflictError
from lotlens.sources.tables import PlantTables
from tests.builders import at, entries, make_input_df, gauge_file, gauge_text, run
from tests.compare import collect_sorted_rows

FILES = [
    gauge_file(path, gauge_text([4, 6]))
    for path in ("L1/F_0001.csv", "L1/F_0002.csv", "L2/F_0001.csv")
]


@pytest.fixture
def store(spark, tmp_path):
    return ProductStore(spark, f"{tmp_path}/data")


def make_film_products_df(spark, **film_by_lot):
    return make_input_df(
        spark,
        "lot_products",
        [{"lot_id": lot, "film_material": film} for lot, film in film_by_lot.items()],
    )


def test_highest_revision_replaces_entire_row_regardless_of_arrival_order(spark, store):
    revisions = {
        1: {"A": "x", "B": "x", "C": "x"},
        2: {"A": "X", "B": "x", "D": None},
        3: {"A": "x", "B": None},
    }
    assert [
        store.revise(make_film_products_df(spark, **revisions[revision]), revision)
        for revision in (1, 3, 2, 3)
    ] == [3, 2, 3, 0]
    assert collect_sorted_rows(
        PlantTables(spark, store.data_dir).products()
    ) == collect_sorted_rows(make_film_products_df(spark, A="x", B=None, C="x", D=None))
    assert collect_sorted_rows(
        store.versions(), "lot_id", "revision", "next_revision", "film_material"
    ) == [
        ("A", 1, 2, "x"),
        ("A", 2, 3, "X"),
        ("A", 3, None, "x"),
        ("B", 1, 3, "x"),
        ("B", 3, None, None),
        ("C", 1, None, "x"),
        ("D", 2, None, None),
    ]


def test_revision_loads_incrementally_but_rejects_conflicts_and_null_keys(spark, store):
    assert store.revise(make_film_products_df(spark, A="x"), 1) == 1
    assert (
        store.revise(
            make_film_products_df(spark, A="x", B="x").union(
                make_film_products_df(spark, B="x")
            ),
            1,
        )
        == 1
    )
    null_key_df = make_input_df(spark, "lot_products", [{"film_material": "x"}])
    for invalid_df in (
        make_film_products_df(spark, A="y"),
        make_film_products_df(spark, C="y"),
        null_key_df,
    ):
        with pytest.raises(RevisionConflictError):
            store.revise(make_film_products_df(spark, C="x").union(invalid_df), 1)
    assert collect_sorted_rows(store.current()) == collect_sorted_rows(
        make_film_products_df(spark, A="x", B="x")
    )
