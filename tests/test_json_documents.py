"""Tests for JSON parsing. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stumpline.functions.json_values import (
    as_date,
    as_integer,
    as_text,
    kind_of,
    parse_json_strict,
)
from stumpline.operators.json_documents import parse_column
from stumpline.operators.json_records import split_records
from tests.builders import values


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_null_tokens_are_matched_exactly(spark):
    expected = {
        "": None,
        "null": None,
        "\\n": None,
        "\n": "\n",
        "NULL": "NULL",
        " ": " ",
    }
    assert evaluate(spark, as_text, expected) == expected


def test_as_integer_accepts_only_plain_integers(spark):
    expected = {"007": 7, "-2": -2} | dict.fromkeys(
        [" 7", "+7", "7\n", "2.5", "9" * 20, "six"]
    )
    assert evaluate(spark, as_integer, expected) == expected


def test_as_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2023",
        "2023-1-5",
        "2023-01-05 12:00",
        "0000-01-01",
        "TBC",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    assert evaluate(spark, as_date, expected) == expected


def test_parse_json_strict_requires_exactly_one_value(spark):
    expected = {" [1]\r\n": [1]} | dict.fromkeys(
        ["[1] x", "[1],[2]", "[1][2]", "[1]]}", "[1", ""]
    )
    assert (
        evaluate(spark, lambda text: parse_json_strict(text, "array<int>"), expected)
        == expected
    )


def test_kind_of_returns_json_type(spark):
    expected = {
        **{
            "{}": "object",
            "[]": "array",
            "[1, {}]": "array",
            '"[]"': "string",
            "-1.5e3": "number",
        },
        **{"true": "boolean", "false": "boolean", "null": "null", None: "missing"},
    }
    assert evaluate(spark, kind_of, expected) == expected


def test_files_split_into_numbered_records(spark):
    files = {
        "object": '{"a": 1}',
        "array": '\n [{"a": 2}, "{\\"a\\": 9}", null, [{"a": 9}], {"a": 3}]',
        "empty array": "[]",
        "two values": '{"a": 1}, {"a": 2}',
    }
    files_df = spark.createDataFrame(
        list(files.items()), "name string, file_text string"
    )
    records_df = split_records(files_df, ["a"])
    assert values(records_df, "name", "file_fault", "record_number", "a") == [
        *(
            ("array", None, n, a)
            for n, a in enumerate(["2", None, None, None, "3"], start=1)
        ),
        ("empty array", None, None, None),
        ("object", None, 1, "1"),
        ("two values", "bad_json", None, None),
    ]


def test_split_records_rejects_malformed_json(spark):
    texts = [
        "[1,]",
        "[,1]",
        "[1 2]",
        '{"a":1,}',
        "{1:2}",
        '{"a" 1}',
        "[NaN]",
        "{'a':1}",
        "[01]",
    ]
    texts += ['["\t"]', "[1]]", "\f[]", '{"a":[}', "", None]
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "name int, file_text string"
    )
    assert values(split_records(files_df, ["a"]), "file_fault") == ["bad_json"] * len(
        texts
    )


def test_number_to_string_coercion_is_independent_of_sibling_fields(spark):
    texts = [(f'{{"season": 2019.0, "id": {number}}}',) for number in ("7", '"7"')]
    df = spark.createDataFrame(texts, "text string")
    parsed_df = parse_column(df, "text", "struct<season:string,id:int>")
    assert values(parsed_df, "text.season", "text.id") == [("2019", 7)] * 2


ANY_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from([2.5, "4", " 4", "", "x"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("aAb"), children),
    max_leaves=8,
)
OBJECTS_WITH_EXPECTED_KEYS = st.fixed_dictionaries(
    {"a": ANY_JSON, "b": st.lists(ANY_JSON, max_size=3)}
)
NEARLY_VALID_ARRAYS = st.lists(ANY_JSON | OBJECTS_WITH_EXPECTED_KEYS, max_size=3)


def expected_integers(element) -> list[int | None]:
    fields = element if isinstance(element, dict) else {}
    b_items = fields["b"] if isinstance(fields.get("b"), list) else []
    return [
        int(v) if re.fullmatch(r"-?\d+", str(v)) else None
        for v in [fields.get("a"), *b_items]
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NEARLY_VALID_ARRAYS, min_size=15, max_size=15))
def test_type_mismatch_nulls_only_the_affected_value(spark, documents):
    df = spark.createDataFrame([(json.dumps(doc),) for doc in documents], "text string")
    parsed_rows = parse_column(
        df, "text", "array<struct<a:int,b:array<bigint>>>"
    ).collect()
    actual = [
        [[e.a, *(e.b or [])] if e else [None] for e in row.text] for row in parsed_rows
    ]
    assert actual == [
        [expected_integers(element) for element in doc] for doc in documents
    ]
