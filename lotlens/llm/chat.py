"""Format conversations as training text with a loss mask, using only native Spark expressions.

A conversation's turns are collected as structs and sorted, consecutive turns with the same role are merged
into one message, and the messages are concatenated. Merged turns stay delimited and control strings
inside the text are escaped, so :func:`parse_turns` recovers the original turns exactly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.frames import add_row_number
from lotlens.operators.joins import lookup_join
from lotlens.workspace import stage

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_CURSOR_TYPE = "struct<at: int, spans: array<struct<start: int, length: int>>>"


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit a formatted conversation.

    The layout is ``begin``, then per message ``role`` ROLE ``text`` TEXT [``part`` TEXT ...] ``end``, then ``finish``.
    ``reserved`` lists additional strings to escape because a tokenizer could treat them as control tokens.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    part: str = "<|part|>"
    end: str = "<|end|>"
    finish: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        start_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or start_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string has one opening character, then others, and no backslash"
            )
        if sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, including reserved ones. None of them can appear in escaped text."""
        return (
            self.begin,
            self.role,
            self.text,
            self.part,
            self.end,
            self.finish,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, even if it is already escaped."""
        pattern = "|".join(
            rf"{_escape_regex(control[0])}(?=\\*+{_escape_regex(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        lookarounds = "|".join(
            rf"(?<={_escape_regex(control[0])}\\)(?=\\*+{_escape_regex(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\(?:{lookarounds})", "")


def _assign_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``segment`` and its conversation's ``n_segments``.

    Only conversations longer than ``max_turns`` are ranked. The last turn of a segment is also copied into
    the next segment, with empty text and ``own`` set to false.
    """
    segment_counts = df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / max_turns).alias("n_segments")
    )
    long_conversations = stage(segment_counts.filter("n_segments > 1"))
    single_segment_cols = {
        "n_segments": F.lit(1).cast("bigint"),
        "segment": F.lit(0).cast("bigint"),
        "own": F.lit(True),
    }
    if long_conversations.isEmpty():
        return df.withColumns(single_segment_cols)
    joined_df = lookup_join(df, long_conversations, ["conv_id"])
    ranked_df = add_row_number(
        joined_df.filter("n_segments IS NOT NULL"),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        "place",
    )
    segments_expr = f"sequence(place div {max_turns}, least((place + 1) div {max_turns}, n_segments - 1))"
    segmented_df = (
        ranked_df.selectExpr("*", f"explode({segments_expr}) AS segment")
        .withColumn("own", F.expr(f"segment = place div {max_turns}"))
        .withColumn("text", F.expr("if(own, text, '')"))
    )
    return (
        joined_df.filter("n_segments IS NULL")
        .withColumns(single_segment_cols)
        .unionByName(segmented_df.drop("place"))
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into messages, each with an array of texts."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message["role"] == turn["role"]
        preceding = F.when(
            is_same_role, F.slice(messages, 1, F.array_size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(
            is_same_role, F.array_append(last_message["texts"], turn["text"])
        ).otherwise(F.array(turn["text"]))
        return F.concat(
            preceding,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        body = F.array_join(message["texts"], template.part)
        return F.concat(
            F.lit(template.role),
            message["role"],
            F.lit(template.text),
            body,
            F.lit(template.end),
        )

    return F.concat(
        F.lit(template.begin),
        F.array_join(F.transform(messages, render_message), ""),
        F.lit(template.finish),
    )


def _compute_loss_spans(
    messages: Column, template: ChatTemplate, trained_role: str
) -> Column:
    def make_cursor(offset: Column, spans: Column) -> Column:
        return F.struct(offset, spans).cast(_CURSOR_TYPE)

    def consume_message(message_cursor: Column, message: Column) -> Column:
        def consume_text(text_cursor: Column, text: Column) -> Column:
            span = F.array(
                F.struct(
                    text_cursor["at"].alias("start"), F.length(text).alias("length")
                )
            )
            is_trained = message["role"] == template.escape(F.lit(trained_role))
            spans = F.when(is_trained, F.concat(text_cursor["spans"], span)).otherwise(
                text_cursor["spans"]
            )
            return make_cursor(
                text_cursor["at"] + F.length(text) + len(template.part), spans
            )

        body_offset = (
            message_cursor["at"]
            + len(template.role)
            + F.length(message["role"])
            + len(template.text)
        )
        return F.aggregate(
            message["texts"],
            make_cursor(body_offset, message_cursor["spans"]),
            consume_text,
            lambda acc: make_cursor(
                acc["at"] - len(template.part) + len(template.end), acc["spans"]
            ),
        )

    return F.aggregate(
        messages, make_cursor(F.lit(len(template.begin)), F.array()), consume_message
    )["spans"]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    max_turns: int = 1_024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with ``loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of one ``trained_role`` text.
    The output has one row per conversation, except that a conversation longer than ``max_turns`` is split into
    ``n_segments`` rows, indexed by ``segment``, so that no task has to hold all of it. Splitting only affects
    storage: concatenating the segments gives the unsplit text. Each segment after the first starts inside the
    previous segment's last message, whose role is given by ``open_role``. ``n_messages`` counts only the
    messages that start in the segment.

    A null role or text is treated as an empty string, and rows with a null ``conv_id`` form one conversation.
    Rows with a null ``turn`` sort last. Ties are broken by role and text, and duplicate rows are kept. Other
    columns are ignored. Empty input returns an empty result.
    """
    normalized_df = turns.select(
        F.col("conv_id").alias("conv_id"),
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("turn"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    group_keys = ["conv_id", "segment", "n_segments"]
    sorted_turns = F.sort_array(F.collect_list(F.struct("own", *_TURN_SORT_COLUMNS)))
    grouped_df = (
        _assign_segments(normalized_df, max_turns)
        .groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
    )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            *[template.escape(turn[name]).alias(name) for name in ("role", "text")]
        )

    # Render each segment as a full conversation, then trim the markers that belong to adjacent segments.
    messages = F.col("messages")
    is_continuation = F.col("segment") > 0
    open_role = F.when(is_continuation, messages[0]["role"])
    prefix_length = F.zeroifnull(
        len(template.begin + template.role + template.text) + F.length(open_role)
    )
    suffix_length = F.when(
        F.col("segment") < F.col("n_segments") - 1, len(template.end + template.finish)
    ).otherwise(0)
    rendered_df = grouped_df.select(
        *group_keys, _merge_turns(F.transform("turns", escape_turn)).alias("messages")
    ).withColumns(
        {
            "whole": _render_messages(messages, template),
            "spans": _compute_loss_spans(messages, template, trained_role),
            "head": prefix_length,
        }
    )
    segment_spans_expr = "filter(spans, span -> span.start > head)"
    return rendered_df.select(
        *group_keys,
        template.unescape(open_role).alias("open_role"),
        (F.array_size(messages) - is_continuation.cast("int")).alias("n_messages"),
        F.substr(
            "whole",
            F.col("head") + 1,
            F.length("whole") - F.col("head") - suffix_length,
        ).alias("formatted"),
        F.expr(
            f"transform({segment_spans_expr}, span -> struct(span.start - head AS start, span.length)) AS loss_spans"
        ),
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse ``formatted`` text into an array of structs with each turn's original ``role`` and ``text``.

    To parse a single segment of a conversation, pass its ``open_role``.
    """

    def parse_message(chunk: Column) -> Column:
        role = template.unescape(F.substring_index(chunk, template.text, 1))
        body = F.substring_index(
            F.substring_index(chunk, template.end, 1), template.text, -1
        )
        texts = F.split(body, _escape_regex(template.part))
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    open_role = F.lit(open_role).cast("string")
    header = F.concat(
        F.lit(template.role), template.escape(open_role), F.lit(template.text)
    )
    chunks = F.filter(
        F.split(F.concat_ws("", header, formatted), _escape_regex(template.role)),
        lambda _, index: index > 0,
    )
    return F.filter(
        F.flatten(F.transform(chunks, parse_message)),
        lambda _, index: (index > 0) | open_role.isNull(),
    )


def extract_trained_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the substrings of ``formatted`` covered by ``loss_spans`` and concatenate them with no separator."""
    texts = F.transform(
        loss_spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")
