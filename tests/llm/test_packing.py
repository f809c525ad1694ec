"""Test that fast tokenization matches the reference tokenizer and that sequence packing round-trips exactly."""

import json
import os
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotlens.llm.frames import read_table, write_order_index
from lotlens.llm.packing import (
    PackingLayout,
    pack_documents,
    pack_pool,
    build_training_sequences,
)
from lotlens.llm.queries import packed_pieces
from lotlens.llm.ranked_merges import build_tiktoken_encoder
from lotlens.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x7f\x85\u00a0\u1680\u2003\u3000a1.<é水😀",
    "the",
    "'s",
    "'",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    return Encoder(definition), Tokenizer.from_str(definition)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoding_matches_reference_tokenizer_for_latin_and_adjacent_blocks(encoders):
    templates = [
        "a{0}b {0}c",
        "1{0}2 {0}3",
        ".{0}! {0}?",
        "{0}{0} {0}  {0}\n{0}'s '{0} {0}",
    ]
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x400)
        for template in templates
    ]
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in encoders[1].encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("merges", "tokens", "is_safe"),
    [
        (["a b", "b c", "ab c"], ["ab", "bc", "abc"], True),
        (["a b", "b c", "a bc"], ["ab", "bc", "abc"], False),
        (["a b", "b c"], ["bc", "ab"], False),
    ],
    ids=["regular", "a token that no text reaches", "ids out of order"],
)
def test_tiktoken_encoder_is_built_only_when_equivalent(merges, tokens, is_safe):
    definition = json.loads(read_tokenizer()) | {"added_tokens": []}
    base_tokens = [token for token in definition["model"]["vocab"] if len(token) == 1]
    definition["model"] |= {
        "vocab": {token: n for n, token in enumerate(base_tokens + tokens)},
        "merges": merges,
    }
    encoder = build_tiktoken_encoder(
        definition, Tokenizer.from_str(json.dumps(definition))
    )
    assert (encoder and encoder("abc").tolist()) == ([258] if is_safe else None)


def test_token_ids_are_unchanged_without_tiktoken(monkeypatch, ids_of):
    monkeypatch.setitem(sys.modules, "tiktoken", None)
    assert Encoder(read_tokenizer()).encode(pa.array([generate_text(0)]))[
        0
    ].tolist() == ids_of(generate_text(0))


@given(st.lists(st.integers(1, 80), max_size=40))
@settings(database=None)
def test_pack_pool_fills_all_windows_except_last(lengths):
    windows = list(pack_pool(lengths, (4, 8, 32)))
    assert all(
        sum(piece.length for piece in window) == tier for tier, window in windows[:-1]
    )
    positions = sorted(
        (p.item, p.start + offset)
        for _, window in windows
        for p in window
        for offset in range(p.length)
    )
    assert positions == [
        (item, position)
        for item, length in enumerate(lengths)
        for position in range(length)
    ]
    n_pieces = Counter(piece.item for _, window in windows for piece in window)
    assert all(
        n_pieces[item] <= length // 32 + 2 for item, length in enumerate(lengths)
    )


def test_pack_pool_assigns_tiers_and_fills_gaps_from_smaller_tiers():
    windows = pack_pool([3, 12, 6, 4, 2, 1], (4, 8, 16))
    lengths = [(tier, [piece.length for piece in pieces]) for tier, pieces in windows]
    assert lengths == [(16, [12, 4]), (8, [6, 2]), (4, [3, 1])]


def test_packing_round_trips_edge_case_rows_and_balances_steps(
    spark, ids_of, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rows = [
        *make_edge_case_documents(),
        *[
            (n, generate_text(n, n % 90 if n < 500 else n % 15), "web")
            for n in range(100, 1_500)
        ],
    ]
    layout = PackingLayout(
        tiers=(64, 128, 256), group_tokens=1_024, groups_per_step=2, pool_tokens=10_000
    )
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, rows)).repartition(4), layout
    )
    sequences = {
        row.sequence_id: row for row in build_training_sequences(pieces).collect()
    }

    reconstructed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        assert piece.start == len(reconstructed[piece.doc_id, piece.doc_no])
        window = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id, piece.doc_no] += window[
            piece.offset : piece.offset + piece.length
        ].tolist()
    expected = Counter((doc_id, *ids_of(text), 1) for doc_id, text, _ in rows)
    assert (
        Counter((doc_id, *ids) for (doc_id, _), ids in reconstructed.items())
        == expected
    )
    assert all(len(row.ids) == 4 * row.tier for row in sequences.values())
    assert sum(sum(row.piece_lengths) < row.tier for row in sequences.values()) <= 1
    assert (
        pieces.where("doc_tokens <= 256")
        .groupBy("doc_no")
        .count()
        .where("count > 2")
        .isEmpty()
    )

    schedule = pieces.selectExpr(
        "step", "step_group", "tier", "length", "length * length AS cost"
    ).toPandas()
    groups = schedule.groupby(["step", "step_group"]).sum()
    assert (
        set(schedule.tier) == {64, 128, 256}
        and schedule.groupby("step").tier.nunique().max() == 1
    )
    assert groups.length.max() == 1_024 and (groups.length == 1_024).mean() > 0.9
    assert 2 * groups.cost.groupby("step").max().sum() < 1.02 * groups.cost.sum()


def test_steps_follow_write_order_of_unevenly_sized_files(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    bounds = np.cumsum([0, 900, 500, 1_300, 700, 1_100, 600, 800, 1_500]).tolist()
    for file_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
        rows = [
            {"doc_id": n, "text": generate_text(n, 5 + n % 20)}
            for n in range(start, end)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / f"part-{file_index:05d}-c000.parquet"
        )
    docs = spark.read.parquet(str(tmp_path))
    assert docs.first().doc_id != 0

    layout = PackingLayout(
        tiers=(64, 128), group_tokens=256, groups_per_step=2, pool_tokens=4_000
    )
    pieces = (
        pack_documents(docs, layout, place=write_order_index(docs))
        .drop("ids")
        .toPandas()
    )
    assert sorted(set(pieces.step)) == list(range(pieces.step.nunique()))
    input_offset, training_offset = (
        pieces[key].map(pieces.groupby(key).length.sum().cumsum())
        for key in ("doc_id", "step")
    )
    max_deferred_tokens = (
        8 * len(layout.tiers) * layout.group_tokens * layout.groups_per_step
    )
    assert (
        input_offset - training_offset
    ).max() < 2 * layout.pool_tokens + max_deferred_tokens
    assert (
        pieces.length[training_offset - input_offset > 2 * layout.pool_tokens].sum()
        < 0.05 * pieces.length.sum()
    )


def test_packed_piece_checksums_match_on_sample_data(spark, small_dir, ids_of):
    ids = {
        row.doc_id: [*ids_of(row.text), 1]
        for row in read_table(spark, small_dir, "documents").collect()
    }
    pieces = (
        packed_pieces(spark, small_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert pieces.length.sum() == sum(map(len, ids.values()))
    assert (
        pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset
    ).all()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        assert (
            piece.doc_tokens == len(ids[piece.doc_id])
            and piece.offset + piece.length <= 2_048
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_training_sequences(pack_documents(documents(spark, []))).collect() == []
    )
