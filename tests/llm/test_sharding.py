"""Test slot numbering, and jump consistent hashing against the published reference algorithm."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotlens.llm.frames import add_row_number
from lotlens.llm.queries import document_shards
from lotlens.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_consistent_hash,
    find_rows_to_move,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    write_tables,
)


def reference_jump_hash(key, n_shards):
    state = int(
        hashlib.md5(b"" if key is None else str(key).encode()).hexdigest()[:16], 16
    )
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        state = (state * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    shard_counts = (1, 2, 40, 1_000, 2**31 - 1)
    actual = (
        spark.range(-500, 500)
        .select(
            "id", *[jump_consistent_hash(F.col("id"), count) for count in shard_counts]
        )
        .collect()
    )
    assert all(
        list(shards) == [reference_jump_hash(key, count) for count in shard_counts]
        for key, *shards in actual
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved = find_rows_to_move(spark.range(20_500), 40, 41, "id").collect()
    assert {row.new_shard for row in moved} == {40}
    assert len(moved) == pytest.approx(500, rel=0.15)


def test_slots_are_contiguous_for_any_partitioning_and_shards_are_writable(
    spark, tmp_path
):
    single_partition_df, multi_partition_df = (
        assign_shards(
            with_conflicting_columns(spark.range(0, 900, 1, n_partitions)), 7, "id"
        )
        for n_partitions in (1, 9)
    )
    assignments = collect_sorted_rows(
        single_partition_df, "shard", "slot", "id", "a.b`c", "key"
    )
    assert assignments == collect_sorted_rows(
        multi_partition_df, "shard", "slot", "id", "a.b`c", "key"
    )
    shard_sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    assert {row[3:] for row in assignments} == {
        ("mine", "mine")
    } and "SLOT" not in single_partition_df.columns

    write_shards(single_partition_df, str(tmp_path / "shards"))
    assert (
        spark.read.parquet(str(tmp_path / "shards" / "shard=3")).count()
        == shard_sizes[3]
    )


def test_row_numbering_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = add_row_number(
        spark.range(0, 8_000, 1, 16).selectExpr("id div 9000 AS hot"),
        ["hot"],
        [],
        "place",
    )
    assert collect_sorted_rows(numbered, "place") == [
        (row_number,) for row_number in range(8_000)
    ]
    assert (
        max(
            count
            for _, count in numbered.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3_500
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_every_row_is_assigned_a_unique_slot(spark, tmp_path, rows):
    actual = document_shards(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    encoded_rows = [
        (
            key,
            (text or "").encode(),
            reference_jump_hash(key, 40),
            reference_jump_hash(key, 41),
        )
        for key, text, _ in rows
    ]
    expected = [
        (key, len(text) + 16, zlib.crc32(text), *shards)
        for key, text, *shards in encoded_rows
    ]
    assert Counter((*row[:3], row.shard, row.grown_shard) for row in actual) == Counter(
        expected
    )
    assert len({(row.shard, row.slot) for row in actual}) == len(rows)
