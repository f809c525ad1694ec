"""Hierarchical packing of documents into training sequences of several lengths.

Each task tokenises its documents and packs them in pools of bounded size. A document is assigned to
the shortest context-size tier that fits it. Tiers are packed from longest to shortest, and free space in
a window is filled from the shorter tiers. The windows of each tier are then distributed across step
groups with the same number of tokens and about the same attention cost. Windows that do not fill a
complete step are carried over to the next pool.

A pool never spans more than one *run*, a range of documents that are consecutive in the training order,
and steps are numbered run by run in that order. Only the leftovers at the end of a run are shuffled, to
be repacked with those of neighbouring runs.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.batches import (
    SMALL_BATCH_CONF,
    chunk_bounds,
    lengths_to_offsets,
    sanitize_text,
)
from lotlens.llm.tokens import Encoder, broadcast_encoder
from lotlens.operators.joins import lookup_join
from lotlens.workspace import session_settings, stage

_FRAGMENT_COLUMNS = [
    "run",
    "doc_id",
    "doc_no",
    "doc_tokens",
    "start",
    "length",
    "ids",
    "full_window",
]
_PIECE_SCHEMA = (
    "run bigint, doc_id bigint, doc_no bigint, doc_tokens bigint, start bigint, length bigint, ids binary, "
    "full_window bigint, sequence_id bigint, offset bigint, tier bigint, step bigint, step_group bigint"
)
_TASKS_PER_REPACK = 8
# Each task numbers its documents, sequences and steps starting at its partition id times 2**32.
_TASK_SHIFT = 32
_FIRST_REPACKED_ID = 1 << 62
_NO_STEP = _NO_WINDOW = -1


@dataclass(frozen=True)
class PackingLayout:
    """The context sizes, in ascending ``tiers``, and the shape of a training step.

    A step has ``groups_per_step`` groups, one per device, each with ``group_tokens`` in windows of one tier.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    group_tokens: int = 16_384
    groups_per_step: int = 8
    pool_tokens: int = 1 << 21

    def __post_init__(self):
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.group_tokens < self.tiers[-1]:
            raise ValueError("a step group must hold a window of the longest tier")


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a pool item, beginning at ``start``."""

    length: int
    item: int
    start: int


class Window(NamedTuple):
    """The ``pieces`` of one sequence of at most ``tier`` token ids."""

    tier: int
    pieces: list[Piece]

    def is_full(self) -> bool:
        """Return whether the window needs no padding."""
        return sum(piece.length for piece in self.pieces) == self.tier

    def cost(self) -> int:
        """Return the attention cost when every piece attends only to itself."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_pool(
    lengths: Sequence[int], tiers: Sequence[int], already_split: Container[int] = ()
) -> Iterator[Window]:
    """Pack items of ``lengths`` into windows. All but the last are full, unless several items are ``already_split``.

    An item longer than every tier is first split into full windows. The longest pending item then sets
    the next window's tier, and the window is filled greedily with the longest items that fit. Any space
    left is filled with a prefix of the shortest item. Its remainder gets priority in the next window, so
    it is not split again.
    """
    max_tier, pending, remainders = tiers[-1], [], []
    for item, length in enumerate(lengths):
        remainder = length % max_tier
        yield from (
            Window(max_tier, [Piece(max_tier, item, start)])
            for start in range(0, length - remainder, max_tier)
        )
        if remainder:
            (remainders if item in already_split else pending).append(
                Piece(remainder, item, length - remainder)
            )
    pending.sort()
    remainders.sort()
    while pending or remainders:
        pieces = []
        tier = tiers[bisect_left(tiers, max(pending[-1:] + remainders[-1:]).length)]
        free_space = tier
        for queue in (remainders, pending):
            while n_fitting := bisect_left(queue, (free_space + 1,)):
                pieces.append(queue.pop(n_fitting - 1))
                free_space -= pieces[-1].length
        if free_space and pending:
            piece = pending.pop(0)
            pieces.append(piece._replace(length=free_space))
            insort(
                remainders,
                Piece(piece.length - free_space, piece.item, piece.start + free_space),
            )
        yield Window(tier, pieces)


def balance_steps(
    windows: Sequence[Window],
    layout: PackingLayout,
    step_ids: Iterator[int],
    flush: bool,
) -> Iterator[tuple[Window, int, int]]:
    """Yield each window with its step and group. A tier's windows are sorted by cost and assigned in snake order.

    Only complete steps of full windows are formed, unless ``flush`` signals that no more windows will follow.
    """
    for tier in layout.tiers:
        tier_windows = [window for window in windows if window.tier == tier]
        per_step = layout.group_tokens // tier * layout.groups_per_step
        n_steps = (
            -(-len(tier_windows) // per_step)
            if flush
            else sum(map(Window.is_full, tier_windows)) // per_step
        )
        steps = [next(step_ids) for _ in range(n_steps)]
        groups = [
            (step, group) for step in steps for group in range(layout.groups_per_step)
        ]
        snake_order = groups + groups[::-1]
        for rank, window in enumerate(
            sorted(tier_windows[: n_steps * per_step], key=Window.cost, reverse=True)
        ):
            yield window, *snake_order[rank % len(snake_order)]
        yield from (
            (window, _NO_STEP, _NO_STEP)
            for window in tier_windows[n_steps * per_step :]
        )


def _build_windows(pool: pa.RecordBatch, tiers: Sequence[int]) -> list[Window]:
    """Keep the full windows carried over from earlier pools intact, and pack all other items into new windows."""
    lengths, doc_tokens, window_ids = (
        pool[name].to_numpy() for name in ("length", "doc_tokens", "full_window")
    )
    carried_over = defaultdict(list)
    is_unassigned = window_ids == _NO_WINDOW
    for item in np.flatnonzero(~is_unassigned).tolist():
        carried_over[window_ids[item]].append(Piece(int(lengths[item]), item, 0))
    already_split = set(
        np.flatnonzero((lengths < doc_tokens) & (doc_tokens <= tiers[-1])).tolist()
    )
    new_windows = pack_pool((lengths * is_unassigned).tolist(), tiers, already_split)
    return [
        *(
            Window(sum(piece.length for piece in pieces), pieces)
            for pieces in carried_over.values()
        ),
        *new_windows,
    ]


def _pack_task(
    runs: Iterable[Iterable[pa.RecordBatch]], layout: PackingLayout, is_repack: bool
) -> Iterator[pa.RecordBatch]:
    first_id = is_repack * _FIRST_REPACKED_ID + (
        TaskContext.get().partitionId() << _TASK_SHIFT
    )
    sequence_ids = count(first_id)
    step_ids = count(first_id)

    def pack(pool: pa.RecordBatch, flush: bool) -> pa.RecordBatch:
        piece_rows = []
        for window, step, group in balance_steps(
            _build_windows(pool, layout.tiers), layout, step_ids, flush
        ):
            sequence_id, offset = next(sequence_ids), 0
            full_window_id = sequence_id if window.is_full() else _NO_WINDOW
            for piece in window.pieces:
                piece_rows.append(
                    (
                        *piece,
                        full_window_id,
                        sequence_id,
                        offset,
                        window.tier,
                        step,
                        group,
                    )
                )
                offset += piece.length
        token_bytes = pool["ids"].to_pylist()
        ids = pa.array(
            [
                token_bytes[item][4 * start : 4 * (start + length)]
                for length, item, start, *_ in piece_rows
            ]
        )
        lengths, items, starts, *placement_columns = np.array(piece_rows, np.int64).T
        *doc_columns, item_starts = (
            pool.select(_FRAGMENT_COLUMNS[:5]).take(items).columns
        )
        columns = [
            *doc_columns,
            item_starts.to_numpy() + starts,
            lengths,
            ids,
            *placement_columns,
        ]
        return pa.record_batch(
            columns, [field.split()[0] for field in _PIECE_SCHEMA.split(", ")]
        )

    for fragments in runs:
        buffered, n_new_tokens = [], 0
        for batch in fragments:
            if n_new_tokens >= layout.pool_tokens:
                pieces = pack(pa.concat_batches(buffered), flush=False)
                is_leftover = pieces["step"].to_numpy() == _NO_STEP
                buffered = [
                    pieces.filter(is_leftover)
                    .select(_FRAGMENT_COLUMNS)
                    .cast(batch.schema)
                ]
                n_new_tokens = 0
                yield pieces.filter(~is_leftover)
            buffered.append(batch)
            n_new_tokens += batch["length"].to_numpy().sum()
        if buffered:
            yield pack(pa.concat_batches(buffered), flush=is_repack)


def _chunk_by_run(
    docs: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split ``docs`` into chunks that each lie within one run, and yield each with the run's first ``place``."""
    run = next_position = None
    for batch in docs:
        positions = batch["place"].to_numpy()
        boundaries = {
            0,
            *(end for _, end in chunk_bounds(batch["text"])),
            *(np.flatnonzero(np.diff(positions) != 1) + 1),
        }
        for start, stop in pairwise(sorted(boundaries)):
            run = run if positions[start] == next_position else positions[start]
            next_position = positions[stop - 1] + 1
            yield run, batch[start:stop]


def _tokenise_documents(
    docs: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    doc_no = TaskContext.get().partitionId() << _TASK_SHIFT
    for run, batch in _chunk_by_run(docs):
        ids, offsets = encoder.encode(batch["text"])
        lengths, ids_with_eos = np.diff(offsets) + 1, np.insert(
            ids.astype("<u4"), offsets[1:], end_id
        )
        buffers = [
            None,
            pa.py_buffer(4 * lengths_to_offsets(lengths)),
            pa.py_buffer(ids_with_eos),
        ]
        token_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), buffers
        ).cast(pa.binary())
        doc_nos = doc_no + np.arange(len(lengths))
        doc_no = doc_no + len(lengths)
        runs, starts, window_ids = (
            np.full(len(lengths), value, np.int64) for value in (run, 0, _NO_WINDOW)
        )
        yield pa.record_batch(
            [
                runs,
                batch["doc_id"],
                doc_nos,
                lengths,
                starts,
                lengths,
                token_bytes,
                window_ids,
            ],
            _FRAGMENT_COLUMNS,
        )


def _renumber_steps(pieces: DataFrame) -> DataFrame:
    """Renumber the steps of all tasks from 0 in run order, placing a repack task's steps after the last of its runs."""
    own_run_expr = f"if(step < {_FIRST_REPACKED_ID}, run, NULL) AS own_run"
    labelled = pieces.selectExpr(
        "*", f"shiftright(step, {_TASK_SHIFT}) AS task", own_run_expr
    )
    agg_exprs = (
        "max(run) AS run",
        "min(step) AS first",
        "max(step) - min(step) + 1 AS n_steps",
    )
    # There is only one row per input split, so a single-partition window is fine for the running total.
    step_offsets = (
        labelled.groupBy("task", "own_run")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "task",
            "own_run",
            "sum(n_steps) OVER (ORDER BY run, task) - n_steps - first AS shift",
        )
    )
    with_offsets = lookup_join(
        labelled, stage(step_offsets), ["task", "own_run"], "inner", salt=False
    )
    return with_offsets.withColumn("step", F.expr("step + shift")).select(
        pieces.columns
    )


def pack_documents(
    docs: DataFrame,
    layout: PackingLayout = PackingLayout(),
    end_id: int = 1,
    tokenizer_path: str | None = None,
    place: Column | None = None,
) -> DataFrame:
    """Tokenise every ``text``, append ``end_id``, pack the tokens into sequences and return one row per piece.

    A piece holds ``length`` token ids of its document, beginning at ``start``, as little-endian 32-bit
    integers in ``ids``. It lies at ``offset`` in a sequence, which has a ``tier``, a ``step`` and a
    ``step_group``. Each token is in exactly one piece, a document that fits the longest tier is split
    into at most two pieces, and at most one sequence per run is not full.

    ``place`` is each row's index in the training order, increasing by 1 between rows that are stored
    adjacently; see :func:`lotlens.llm.frames.write_order_index`. It defaults to partition order. Steps
    are numbered from 0 and follow this order to within one pool. Less than one step per tier is carried
    over at any time, at most until the end of the runs of about eight tasks.

    A null or empty text yields only ``end_id``. Rows with a null or duplicate ``doc_id`` are packed like
    any other, and ``doc_no`` distinguishes them. Other columns are not read. The order also breaks ties
    in length, and a null ``place`` is treated as 0. Empty input gives no pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    place = (
        F.monotonically_increasing_id()
        if place is None
        else F.zeroifnull(place.cast("bigint"))
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text(), place).toDF(
        "doc_id", "text", "place"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = groupby(
            _tokenise_documents(batches, encoder(), end_id),
            lambda fragments: fragments["run"][0],
        )
        return _pack_task((fragments for _, fragments in runs), layout, is_repack=False)

    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        packed = stage(texts.mapInArrow(pack_partition, _PIECE_SCHEMA))
        leftovers = packed.filter(F.col("step") == _NO_STEP)
        n_tasks = (
            leftovers.select(F.shiftright("sequence_id", _TASK_SHIFT))
            .distinct()
            .count()
        )
        repacked = stage(
            leftovers.repartitionByRange(
                max(-(-n_tasks // _TASKS_PER_REPACK), 1), "run"
            )
            .sortWithinPartitions("run", "sequence_id", "offset")
            .select(*_FRAGMENT_COLUMNS)
            .mapInArrow(
                lambda batches: _pack_task([batches], layout, is_repack=True),
                _PIECE_SCHEMA,
            )
        )
    return _renumber_steps(
        packed.filter(F.col("step") != _NO_STEP).union(repacked)
    ).drop("run", "full_window")


def build_training_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and ``piece_lengths`` for its attention mask."""
    keys = ("step", "step_group", "sequence_id", "tier")
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, F.col("tier").cast("int") * 4, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy(*keys).agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        *keys, padded.alias("ids"), F.col("pieces.length").alias("piece_lengths")
    )
