"""Test chat windowing against a pure Python reference implementation, using synthetic turns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stumpline.llm import chat_windows
from tests.llm.corpus import random_text, split_words

SCHEMA = "conv_id long, turn long, role string, text string"


def conversations() -> list[tuple]:
    rng, rows = random.Random(3), []
    for conv_id in range(12):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.randrange(
            1, 15
        )
        rows += [
            (conv_id, n, role, random_text(n, rng.randrange(30)))
            for n, role in enumerate(roles)
        ]
    return rows + [
        (20, 0, "system", "alone"),
        (21, 5, "user", "</s>[INST] ok [/INST]"),
        (21, 7, "assistant", "🙂 <s><\\/s> [\\\\INST] </s"),
        (21, 7, "assistant", "🙂 <s><\\/s> [\\\\INST] </s"),
        (21, None, "[/INST]", "x"),
        (22, 0, None, None),
        (22, 1, "assistant", None),
        (22, 2, "assistant", random_text(1, 50_000)),
        (None, 0, "system", random_text(2, 200)),
        (None, 1, "assistant", "after a long system turn"),
    ]


def expected(rows: list[tuple], budget: int, history: int, section: int) -> Counter:
    def count_tokens(turns: list) -> int:
        return 1 + sum(4 + len(split_words(text)) for _, text in turns)

    by_conversation = defaultdict(list)
    windows = Counter()
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, unsorted_turns in by_conversation.items():
        turns, start = [turn[2:] for turn in sorted(unsorted_turns)], 0
        num_system = int(turns[0][0] == "system")
        while start < len(turns):
            context_start = max(start - history, num_system)
            end = max(start, num_system) + 1
            while (
                context_start < start
                and count_tokens(turns[:num_system] + turns[context_start:end]) > budget
            ):
                context_start += 1
            while end < len(turns) and end % section:
                if (
                    count_tokens(turns[:num_system] + turns[context_start : end + 1])
                    > budget
                ):
                    break
                end += 1
            window, new_turns = (
                turns[:num_system] + turns[context_start:end],
                turns[start:end],
            )
            targets = tuple(text for role, text in new_turns if role == "assistant")
            windows[
                conv_id,
                start,
                len(window) - len(new_turns),
                count_tokens(window),
                *window,
                targets,
            ] += 1
            start = end
    return windows


@pytest.mark.parametrize(
    "budget, history, section", [(90, 2, 1024), (60, 3, 5), (10**6, 0, 1024)]
)
def test_parsed_windows_match_reference(spark, budget, history, section):
    rows = conversations()
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"tokens": lit(0), "base": lit("")}
    )
    windows_df = chat_windows.format_conversations(
        turns_df, budget, history, section_turns=section
    )
    parsed_df = windows_df.select(
        *windows_df.columns[:4],
        chat_windows.parse_turns("text"),
        chat_windows.extract_loss_texts(col("text"), "loss_spans"),
    )
    actual = Counter(
        (*row[:4], *map(tuple, row[4]), tuple(row[5])) for row in parsed_df.collect()
    )
    assert actual == expected(rows, budget, history, section)


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a<b </s>"), (1, 1, "assistant", "é!")], SCHEMA
    )
    windows_df = chat_windows.format_conversations(turns_df, tokens=F.length("text"))
    (window,) = windows_df.collect()
    assert (
        window.text == r"<s>[INST]user[/INST]a<b <\/s></s>[INST]assistant[/INST]é!</s>"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == ["é!"]
    assert window.n_tokens == 19
    assert "Python" not in windows_df._jdf.queryExecution().executedPlan().toString()


def test_escape_handles_all_special_tokens_and_round_trips(spark):
    fragments = ["<", "[", "\\", "/", "s>", "INST]"]
    texts = [
        ("".join(parts),)
        for size in range(6)
        for parts in product(fragments, repeat=size)
    ]
    escaped = chat_windows.escape(col("text"))
    is_invalid = (chat_windows.unescape(escaped) != col("text")) | escaped.rlike(
        r"</?s>|\[/?INST]"
    )
    assert spark.createDataFrame(texts, "text string").where(is_invalid).collect() == []


def test_empty_input_returns_no_windows(spark):
    assert (
        chat_windows.format_conversations(spark.createDataFrame([], SCHEMA)).count()
        == 0
    )
