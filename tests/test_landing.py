"""Tests for ingesting landing files into the raw table. All malformed files are synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime

import pytest

from stumpline.plans.raw import load_all_files, load_new_files
from stumpline.quality.landing import inspect_records, build_manifest, raw_table_preview
from stumpline.schemas import MATCH_RAW
from stumpline.sources.landing import list_files
from stumpline.sources.tables import Load, Table, read_table
from tests.builders import snapshot_mtimes, write_landing_file, record, values

SPECIAL_CHAR_NAMES = [
    "a b (2).json",
    "deep/er/and/deeper/100%+#?.json",
    "it's [1]{x}*.json.gz",
]
HIDDEN_NAMES = ["_a.json", ".c.json", "json/_late/b.json", "2020-01-01T10:00.json"]


@pytest.mark.parametrize("entries_per_task", [10_000, 1])
def test_list_files_finds_all_files_regardless_of_task_size(
    spark, landing, entries_per_task
):
    for name in SPECIAL_CHAR_NAMES + HIDDEN_NAMES:
        write_landing_file(landing, name, b"")
    files_df = list_files(spark, str(landing), entries_per_task=entries_per_task)
    sorted_names = sorted(SPECIAL_CHAR_NAMES + HIDDEN_NAMES)
    assert values(files_df) == [
        (name, 0, datetime(2023, 2, 1)) for name in sorted_names
    ]


def test_loads_all_files_except_those_matching_unfinished_pattern(warehouse, landing):
    for name in [*HIDDEN_NAMES, "d.json._COPYING_"]:
        write_landing_file(landing, name, record(1))
    load_all_files(warehouse, str(landing), unfinished="_COPYING_$")
    manifest_df = build_manifest(
        str(landing), warehouse.match_raw.read(), unfinished="_COPYING_$"
    )
    expected = dict.fromkeys(HIDDEN_NAMES, "loaded") | {
        "d.json._COPYING_": "unfinished"
    }
    assert dict(values(manifest_df, "file_name", "status")) == expected


def test_large_file_loads_all_records(warehouse, landing):
    write_landing_file(
        landing,
        "batch.json",
        [record(number, notes="x" * 2**20) for number in range(140)],
    )
    load_all_files(warehouse, str(landing))
    assert values(warehouse.match_raw.read(), "stg_file_row_number") == list(
        range(1, 141)
    )


def test_record_exceeding_parser_limit_is_rejected_as_too_large(
    warehouse, landing, caplog
):
    write_landing_file(
        landing, "1.json", [record(1, notes="x" * 21_000_000), record(2)]
    )
    load_all_files(warehouse, str(landing))
    assert values(warehouse.match_raw.rejects.read(), "reason") == ["too_large"]
    assert values(warehouse.match_raw.read(), "stg_file_row_number") == [2]
    assert "1 records are too large" in caplog.text


def test_json_fields_are_stored_verbatim(warehouse, landing):
    innings = '[ 0.1234567890123456789012345, 1E400, "\\u00e9" ]'
    write_landing_file(
        landing,
        "1.json",
        f'{{"meta": {{}}, "info": 1.0, "innings": {innings} }}'.encode(),
    )
    load_all_files(warehouse, str(landing))
    assert values(warehouse.match_raw.read(), "info", "innings") == [("1.0", innings)]


def test_missing_landing_directory_raises(spark, landing):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(landing / "nowhere"))


@pytest.mark.parametrize(
    ("prefix", "expected"),
    [("2020/", ["2020/1.json"]), ("2021/2.json", ["2021/2.json"]), ("1999", [])],
)
def test_inspect_records_filters_by_path_prefix(spark, landing, prefix, expected):
    for name in ("2020/1.json", "2021/2.json", "2021/3.json"):
        write_landing_file(landing, name, {"Meta": {}, "info": "tba", "innings": None})
    records_df = inspect_records(spark, str(landing), prefix).drop("modified_ts")
    assert values(records_df) == [
        (name, 1, "missing", "string", "null", '"tba"') for name in expected
    ]


def test_raw_rows_preserve_json_fields_and_source_file_metadata(warehouse, landing):
    document = record(
        1, notes={"text": 'Ōtaki "𝒱"\n', "share": 0.125, "big": 10**30, "no": None}
    )
    document["innings"][0]["unknown"] = ["null", "", 1.5, "𝒱"]
    modified_at = datetime(2021, 10, 2, 16, 45, 1)
    write_landing_file(
        landing, SPECIAL_CHAR_NAMES[1], ["withdrawn", document], modified_at
    )
    load_all_files(warehouse, str(landing))

    (row,) = warehouse.match_raw.rows().collect()
    assert {name: json.loads(row[name]) for name in document} == document
    content_hash = hashlib.md5(
        (landing / SPECIAL_CHAR_NAMES[1]).read_bytes()
    ).hexdigest()
    assert row[:4] == (SPECIAL_CHAR_NAMES[1], 2, content_hash, modified_at)


def test_invalid_records_are_rejected_with_reason(warehouse, landing):
    valid = record(1)
    contents_by_reason = {
        "bad_json": [
            b"",
            b'{"meta": {',
            json.dumps(valid).encode() + b" x",
            b'{"meta": "\xff"}',
        ],
        "no_records": [[]],
        "not_object": [7, [None], [[valid]]],
        "bad_meta": [valid | {"meta": "{}"}, {"info": {}, "innings": []}],
        "bad_info": [valid | {"info": None}],
        "bad_innings": [valid | {"innings": "[]"}, valid | {"innings": {}}],
    }
    expected = []
    for reason, contents in contents_by_reason.items():
        for index, content in enumerate(contents):
            write_landing_file(landing, f"{reason}{index}", content)
            expected.append((f"{reason}{index}", reason))
    write_landing_file(landing, "good", valid | {"info": "null", "innings": []})
    load_all_files(warehouse, str(landing))
    assert values(
        warehouse.match_raw.rejects.read(), "stg_file_name", "reason"
    ) == sorted(expected)
    assert values(warehouse.match_raw.read(), "stg_file_name") == ["good"]


def test_incremental_load_ingests_only_new_and_repaired_files(
    warehouse, landing, monkeypatch
):
    for name, content in {
        "kept": record(1),
        "edited": record(2),
        "cut": b"{",
        "none": [],
    }.items():
        write_landing_file(landing, name, content)
    assert load_new_files(warehouse, str(landing)) == Load(1)

    mtimes_before = snapshot_mtimes(warehouse.root.path)
    original_read = Table.read
    tables_read = []
    monkeypatch.setattr(
        Table,
        "read",
        lambda *args: tables_read.append(args[0].spec.name) or original_read(*args),
    )
    assert load_new_files(warehouse, str(landing)) is None
    assert tables_read == ["seen_files"]
    assert snapshot_mtimes(warehouse.root.path) == mtimes_before

    write_landing_file(landing, "edited", record(22), datetime(2023, 3, 1))
    write_landing_file(landing, "cut", record(3), datetime(2023, 3, 1))
    write_landing_file(landing, "backdated copy", record(1), datetime(1999, 1, 1))
    assert load_new_files(warehouse, str(landing)) == Load(2)
    assert values(warehouse.match_raw.read([2]), "stg_file_name") == [
        "backdated copy",
        "cut",
    ]


def test_manifest_reconciles_landed_and_loaded_files(warehouse, landing, tmp_path):
    for name in ("same", "edited", "gone"):
        write_landing_file(tmp_path / "earlier", name, [record(1), record(2)])
    load_all_files(warehouse, str(tmp_path / "earlier"))
    current_files = {"same": [record(1), record(2)], "edited": record(1), "fresh": b""}
    for name, content in current_files.items():
        write_landing_file(landing, name, content)
    manifest_df = build_manifest(str(landing), warehouse.match_raw.read())
    assert values(manifest_df, "file_name", "raw_rows", "status") == [
        ("edited", 2, "changed"),
        ("fresh", 0, "new"),
        ("gone", 2, "removed"),
        ("same", 2, "loaded"),
    ]


def test_preview_returns_sample_rows_and_total_row_count(spark, awkward_data):
    raw_df = read_table(spark, awkward_data, MATCH_RAW)
    preview_df = raw_table_preview(spark, awkward_data)
    assert values(preview_df, "table_rows") == [raw_df.count()] * 10
    sample_df = preview_df.drop("table_rows")
    assert sample_df.exceptAll(raw_df.select(sample_df.columns)).isEmpty()
