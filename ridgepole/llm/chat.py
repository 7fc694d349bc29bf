"""Render conversation turns as chat template text with a loss mask, using only SQL expressions."""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from ridgepole.llm.relational import let, null_to_empty, with_rank
from ridgepole.sources.scratch import Scratch

MAX_TURNS = 1024
MAX_BYTES = 16 * 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, the role, `body`, the turn texts separated by `joiner`, then `end`.

    Control strings inside roles and texts are escaped by inserting a backslash after their first character. Already
    escaped ones get an extra backslash. Escaping is lossless and leaves all other text unchanged.

    Attributes:
        reserved: Additional tokenizer control strings that must also be escaped.
        loss_roles: Roles whose texts contribute to the training loss.
    """

    start: str = "<s>"
    body: str = "<|text|>"
    joiner: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and none of their first ones later on"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, including the reserved ones."""
        return (self.start, self.body, self.joiner, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return regexp_replace(text, self._heads(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with `escape`."""
        return regexp_replace(text, self._heads(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original `role` and `text` of each turn."""

        def parse(fields: Column) -> Column:
            role = self.unescape(substr(fields[0], lit(len(self.start) + 1))).alias(
                "role"
            )
            texts = split(fields[1], re.escape(self.joiner))
            return transform(
                texts, lambda text: struct(role, self.unescape(text).alias("text"))
            )

        messages = array_remove(split(formatted, re.escape(self.end)), "")
        return flatten(
            transform(
                messages,
                lambda message: let(split(message, re.escape(self.body)), parse),
            )
        )

    def read_loss_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the original, unescaped texts covered by the loss mask."""
        return transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    def _heads(self, suffix: str) -> str:
        """Build a regex matching the first character of a control string, escaped or not, followed by `suffix`."""
        heads = "".join(re.escape(control[0]) for control in self.controls)
        tails = "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{heads}])(?={tails}){suffix}"


def format_chats(
    df: DataFrame,
    scratch: Scratch,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
    max_bytes: int = MAX_BYTES,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format each conversation, returning its key, `part`, `text`, `loss_spans`, `n_turns` and `n_messages`.

    Consecutive turns with the same role are merged into one message. Each span covers the text of one turn as
    [`start`, `end`), in zero-based code points. A conversation exceeding `max_turns` rows or `max_bytes` of text is
    split into parts, numbered from 0, so that no task holds all of it. Parts are valid both individually and
    concatenated. A turn is never split.

    Every row is a turn, including duplicates. Rows are ordered by turn number (nulls last), then role and text. Null
    roles and texts are treated as empty, and rows with a null key form one conversation. Other columns are ignored.
    """
    turns_df = df.select(
        col(key).alias("key"),
        struct(
            isnull(turn).alias("unnumbered"),
            col(turn).alias("number"),
            null_to_empty(role).alias("role"),
            null_to_empty(text).alias("text"),
        ).alias("turn"),
    )
    merged_df = _sorted_parts(turns_df, max_turns, max_bytes, scratch).select(
        "key",
        "part",
        size("turns").alias("n_turns"),
        _merge_turns(col("turns"), template).alias("messages"),
    )
    return merged_df.select(
        col("key").alias(key),
        "part",
        _render_messages(col("messages"), template).alias("text"),
        _loss_spans(col("messages"), template).alias("loss_spans"),
        "n_turns",
        size("messages").alias("n_messages"),
    )


def audit_chats(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
) -> DataFrame:
    """Parse the output of `format_chats` and summarize each conversation for reconciliation with its source.

    `n_turns` and `turns_sha256` cover every turn, serialized as role, newline, text, newline. `loss_chars` and
    `loss_sha256` cover the concatenated texts under the loss mask. `formatted_chars` and `n_messages` report the size.
    Parts are parsed before the shuffle, but a digest cannot be computed per part, so its input must fit in one row.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    parsed_df = formatted_df.select(
        key,
        "part",
        transform(template.read_turns(col("text")), serialize_turn).alias("lines"),
        template.read_loss_texts(col("text"), col("loss_spans")).alias("learned"),
        length("text").alias("chars"),
        "n_messages",
    )
    conversations_df = parsed_df.groupBy(key).agg(
        sort_array(collect_list(struct("part", "lines", "learned"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )
    lines = flatten("parts.lines")
    loss_text = array_join(flatten("parts.learned"), "")
    return conversations_df.select(
        key,
        size(lines).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def _sorted_parts(
    df: DataFrame, max_turns: int, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Collect sorted `turns` per part. Only long conversations are ranked; their longest turn sets the part size."""
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    single_part = lit(0).cast("long").alias("part")
    n_bytes = octet_length("turn.text")
    sizes_df = df.groupBy(col("key").alias("long_key")).agg(
        ((count("*") > max_turns) | (F.sum(n_bytes) > max_bytes)).alias("is_long"),
        F.max(n_bytes).alias("longest"),
    )
    part_turns = expr(
        f"greatest(least({max_bytes:d} DIV greatest(longest, 1), {max_turns:d}), 1) AS part_turns"
    )
    long_df = scratch.pin(sizes_df.filter("is_long").select("long_key", part_turns))
    if long_df.isEmpty():
        return df.groupBy("key").agg(single_part, sorted_turns)
    is_long = col("key").eqNullSafe(col("long_key"))
    ranked_df = with_rank(
        df.join(long_df, is_long).drop("long_key"), "key", ["turn"], "rank", scratch
    )
    split_df = ranked_df.groupBy("key", expr("rank DIV part_turns AS part")).agg(
        sorted_turns
    )
    return (
        df.join(long_df, is_long, "left_anti")
        .groupBy("key")
        .agg(single_part, sorted_turns)
        .unionByName(split_df)
    )


def _merge_turns(turns: Column, template: ChatTemplate) -> Column:
    """Escape the turns and merge consecutive ones with the same role into (`role`, `texts`) messages."""

    def make_message(role: Column, texts: Column) -> Column:
        return struct(role.alias("role"), texts.alias("texts"))

    def merge(acc: Column, current: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = make_message(last["role"], concat(last["texts"], current["texts"]))
        updated = concat(F.slice(acc, 1, size(acc) - 1), array(merged))
        return when(last["role"] == current["role"], updated).otherwise(
            concat(acc, array(current))
        )

    escape = template.escape
    messages = transform(
        turns,
        lambda turn: make_message(escape(turn["role"]), array(escape(turn["text"]))),
    )
    return aggregate(
        messages,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        merge,
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        texts = concat_ws(template.joiner, message["texts"])
        return concat(
            lit(template.start),
            message["role"],
            lit(template.body),
            texts,
            lit(template.end),
        )

    return array_join(transform(messages, render), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            end = acc["offset"] + length(text)
            appended = concat(
                acc["spans"],
                array(struct(acc["offset"].alias("start"), end.alias("end"))),
            )
            spans = when(
                message["role"].isin(list(template.loss_roles)), appended
            ).otherwise(acc["spans"])
            return make_state(end + len(template.joiner), spans)

        body_offset = (
            state["offset"]
            + length(message["role"])
            + len(template.start + template.body)
        )
        end_adjustment = len(template.end) - len(template.joiner)
        return aggregate(
            message["texts"],
            make_state(body_offset, state["spans"]),
            scan_text,
            lambda acc: make_state(acc["offset"] + end_adjustment, acc["spans"]),
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(messages, initial_state, scan_message)["spans"]
