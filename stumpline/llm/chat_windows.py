"""Format conversations as training windows within a token budget, using only Spark SQL.

Windows are split at turn boundaries. Each starts with the conversation's system
turn and repeats a few turns of history. The loss mask covers only the first
occurrence of an assistant turn, so every response is trained on exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from stumpline.llm.frames import checkpoint_and_release
from stumpline.llm.text import WORD_PATTERN
from stumpline.operators.lookups import can_broadcast, join_null_safe
from stumpline.operators.sequences import running_totals

# Window format: BEGIN, then ROLE_OPEN role ROLE_CLOSE text TURN_END for each turn.
BEGIN = "<s>"
ROLE_OPEN = "[INST]"
ROLE_CLOSE = "[/INST]"
TURN_END = "</s>"

_MARKER_TOKENS_PER_TURN = 4
_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:/?s>|/?INST\]))"
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def escape(column: Column) -> Column:
    r"""Escape control markers with a backslash: ``</s>`` becomes ``<\/s>``.

    Markers that are already escaped get another backslash, so ``unescape`` restores any text.
    """
    return regexp_replace(column, rf"([<\[]){_MARKER_SUFFIX_PATTERN}", r"$1\\")


def unescape(column: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(column, rf"([<\[])\\{_MARKER_SUFFIX_PATTERN}", "$1")


def format_conversations(
    turns_df: DataFrame,
    token_budget: int = 512,
    history_turns: int = 2,
    tokens: Column | None = None,
    section_turns: int = 1024,
) -> DataFrame:
    """Split conversations into windows of at most ``token_budget`` tokens, one row per window.

    ``turns_df`` requires ``conv_id``, ``turn``, ``role`` and ``text``. ``tokens`` is the
    token count of a row's text and defaults to its word count; each marker counts as
    one token. Returns ``conv_id``, ``first_turn`` (the zero-based position of the
    window's first new turn), ``n_repeated``, ``n_tokens``, ``text`` and ``loss_spans``
    (in code points). The system turn is the conversation's first turn, if it has that
    role. Each window repeats up to ``history_turns`` earlier turns, or fewer if they
    do not fit. Turns are never truncated: a turn that does not fit with the system
    turn gets its own window, with ``n_tokens`` over budget. Long conversations are
    distributed across tasks in sections of ``section_turns`` turns, and each section
    starts a new window.

    Null text and roles are treated as empty. Rows are ordered by turn (nulls last),
    then role and text. Duplicate rows count as separate turns. Null ids form a single
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    text, role = (coalesce(name, lit("")) for name in ("text", "role"))
    token_count = regexp_count(text, lit(WORD_PATTERN)) if tokens is None else tokens
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (coalesce(token_count.cast("long"), lit(0)) + _MARKER_TOKENS_PER_TURN).alias(
            "tokens"
        ),
    )
    return _WindowBuilder(token_budget, history_turns).of(
        _build_sections(normalized_df, history_turns, section_turns)
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a rendered window into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, ROLE_CLOSE, 1), ROLE_OPEN, -1)
        content = substring_index(turn, ROLE_CLOSE, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each span in a window's loss mask."""
    return transform(
        loss_spans, lambda span: unescape(text.substr(span.start + 1, span.length))
    )


def _build_sections(
    turns_df: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Group turns into sections of bounded size.

    Each ``turns`` array holds ``borrowed`` context turns from earlier sections, followed
    by the section's own turns, which start at position ``base`` in the conversation.
    """
    counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = checkpoint_and_release(
        counts_df.where(col("count") > section_turns).select("conv_id")
    )
    if long_ids_df.isEmpty():
        return _build_single_sections(turns_df)
    long_ids_df = broadcast(long_ids_df) if can_broadcast(long_ids_df) else long_ids_df
    short_df = join_null_safe(turns_df, long_ids_df, ["conv_id"], "anti")
    long_df = join_null_safe(turns_df, long_ids_df, ["conv_id"], "semi")
    return _build_single_sections(short_df).unionByName(
        _split_into_sections(long_df, history_turns, section_turns)
    )


def _collect_sorted_turns(*sort_columns: str) -> Column:
    payload = struct("role", "text", "tokens").alias("own")
    return array_sort(collect_list(struct(*sort_columns, payload)))["own"].alias(
        "turns"
    )


def _build_single_sections(turns_df: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    conversations_df = turns_df.groupBy("conv_id").agg(
        _collect_sorted_turns("unnumbered", "turn")
    )
    return conversations_df.withColumns({"base": zero, "borrowed": zero})


def _split_into_sections(
    turns_df: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    with_id_df = checkpoint_and_release(
        turns_df.withColumn("serial", monotonically_increasing_id())
    )
    numbered_df = running_totals(
        with_id_df, ["conv_id"], [*_TURN_SORT_COLUMNS, "serial"], {"place": lit(1)}
    )
    counts_df = checkpoint_and_release(with_id_df.groupBy("conv_id").count())
    is_system = "place = 1 AND role = 'system'"
    last_use = f"if({is_system}, count, least(place + {history_turns}, count))"
    section_ids = expr(
        f"sequence((place - 1) div {section_turns}, ({last_use} - 1) div {section_turns})"
    )
    return (
        join_null_safe(checkpoint_and_release(numbered_df), counts_df, ["conv_id"])
        .withColumn("section", explode(section_ids))
        .withColumn("base", col("section") * section_turns)
        .groupBy("conv_id", "base")
        .agg(
            _collect_sorted_turns("place"),
            count_if(col("place") <= col("base")).alias("borrowed"),
        )
    )


@dataclass(frozen=True)
class _WindowBuilder:
    """Split sections into spans of turns and render each span as a window.

    A span repeats the turns in ``[since, first)`` as history; its new turns start at ``first``.
    """

    budget: int
    history: int

    def of(self, sections_df: DataFrame) -> DataFrame:
        prefix_sums = aggregate(
            "turns.tokens",
            expr("array(0L)"),
            lambda acc, tokens: array_append(acc, element_at(acc, -1) + tokens),
        )
        system_turn_count = expr("int(turns[0].role = 'system')")
        with_sums_df = sections_df.withColumns(
            {"before": prefix_sums, "system": system_turn_count}
        )
        rendered_turns = transform("turns", _render_turn)
        with_spans_df = with_sums_df.withColumns(
            {"spans": self._spans(), "turns": rendered_turns}
        )
        windows_df = with_spans_df.select(
            "conv_id", inline(transform("spans", self._window))
        )
        return windows_df.select(
            "conv_id",
            "first_turn",
            "n_repeated",
            "n_tokens",
            concat(lit(BEGIN), array_join("shown.text", "")).alias("text"),
            _loss_spans(col("shown"), col("n_repeated")).alias("loss_spans"),
        )

    @staticmethod
    def _tokens(start: Column, end: Column) -> Column:
        """Count the tokens in ``BEGIN``, the system turn and the turns in ``[start, end)``."""
        prefix_sums = col("before")
        return 1 + prefix_sums[col("system")] + prefix_sums[end] - prefix_sums[start]

    def _opened_at(self, first_index: Column) -> Column:
        """Start a span at ``first_index`` with as much history as fits in the token budget."""
        min_start = greatest(first_index - self.history, col("system"))
        valid_starts = F.filter(
            sequence(min_start, greatest(min_start, first_index)),
            lambda start: (start >= first_index)
            | (self._tokens(start, first_index + 1) <= self.budget),
        )
        return array(struct(valid_starts[0].alias("since"), first_index.alias("first")))

    def _spans(self) -> Column:
        first_index = col("borrowed").cast("int")

        def add_turn(spans: Column, turn: Column) -> Column:
            fits_budget = (
                self._tokens(element_at(spans, -1).since, turn + 1) <= self.budget
            )
            in_current_span = fits_budget | (
                turn <= greatest(first_index, col("system"))
            )
            return when(in_current_span, spans).otherwise(
                concat(spans, self._opened_at(turn))
            )

        return aggregate(
            sequence(first_index, size("turns") - 1),
            self._opened_at(first_index),
            add_turn,
        )

    def _window(self, span: Column, index: Column) -> Column:
        end = coalesce(get("spans", index + 1)["first"], size("turns"))
        system_turn = F.slice("turns", 1, col("system"))
        window_turns = concat(
            system_turn, F.slice("turns", span.since + 1, end - span.since)
        )
        return struct(
            (col("base") + span["first"] - col("borrowed")).alias("first_turn"),
            (col("system") + span["first"] - span.since).alias("n_repeated"),
            self._tokens(span.since, end).alias("n_tokens"),
            window_turns.alias("shown"),
        )


def _render_turn(turn: Column) -> Column:
    """Render a turn with its markers, recording the length of the role header before its text."""
    header = concat(lit(ROLE_OPEN), escape(turn.role), lit(ROLE_CLOSE))
    return struct(
        concat(header, escape(turn.text), lit(TURN_END)).alias("text"),
        F.length(header).alias("head"),
        (turn.role == "assistant").alias("is_target"),
    )


def _loss_spans(window_turns: Column, n_repeated: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def add_turn(acc: Column, index: Column) -> Column:
        turn = window_turns[index]
        turn_length = F.length(window_turns[index].text)
        start = acc.at + turn["head"]
        length = turn_length - turn["head"] - len(TURN_END)
        span = struct(start.alias("start"), length.alias("length"))
        updated_spans = array_append(acc.spans, span)
        in_loss_mask = turn.is_target & (index >= n_repeated)
        return make_state(
            acc.at + turn_length, when(in_loss_mask, updated_spans).otherwise(acc.spans)
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    indices = sequence(lit(0), size(window_turns) - 1)
    return aggregate(indices, make_state(lit(len(BEGIN)), empty_spans), add_turn).spans
