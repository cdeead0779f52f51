"""Profile the raw documents to detect schema drift, mixed types and null tokens."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, count, inline_outer

from stumpline.functions.json_values import NULL_TOKENS
from stumpline.operators.documents import RECORD_KEY
from stumpline.operators.stages import spread
from stumpline.schemas import MATCH_RAW
from stumpline.sources.tables import read_table

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_COUNTS_SCHEMA = (
    "array<struct<json_path:string,kind:string,value_count:bigint,null_tokens:bigint>>"
)


def _path_counter(root_path: str, maps: Collection[str]):
    """Return an Arrow UDF that counts the values in a JSON string by path and type.

    A Python UDF is needed because SQL cannot traverse arbitrarily nested JSON in a single pass.
    """

    def count_paths(text: str | None) -> list[tuple]:
        try:
            # ``int`` rejects NaN and Infinity, which Python would otherwise accept as valid JSON.
            document = json.loads(text, parse_int=float, parse_constant=int)
        except (TypeError, ValueError):
            return []
        counts = []
        pending = {root_path: [document]}
        path_heap = [root_path]
        while path_heap:
            # Sorted order visits a path after all its ancestors, even if a key contains a dot.
            path = heapq.heappop(path_heap)
            values_by_type = defaultdict(list)
            children = defaultdict(list)
            for value in pending.pop(path):
                values_by_type[_JSON_TYPES[type(value)]].append(value)
            for json_type, values in values_by_type.items():
                null_tokens = (
                    sum(map(values.count, NULL_TOKENS)) if json_type == "string" else 0
                )
                counts.append(
                    (
                        path.encode(errors="replace").decode(),
                        json_type,
                        len(values),
                        null_tokens,
                    )
                )
            for elements in values_by_type["array"]:
                children["[]"] += elements
            is_map = path in maps
            for obj in values_by_type["object"]:
                for key, value in obj.items():
                    children[".*" if is_map else "." + key].append(value)
            for segment, values in children.items():
                if path + segment not in pending:
                    heapq.heappush(path_heap, path + segment)
                pending.setdefault(path + segment, []).extend(values)
        return counts

    @arrow_udf(_PATH_COUNTS_SCHEMA)
    def count_paths_udf(texts: pa.Array) -> pa.Array:
        str_type, int_type = pa.string(), pa.int64()
        fields = {
            "json_path": str_type,
            "kind": str_type,
            "value_count": int_type,
            "null_tokens": int_type,
        }
        return pa.array(
            [count_paths(text.as_py()) for text in texts], pa.list_(pa.struct(fields))
        )

    return count_paths_udf


def json_path_profile(
    spark: SparkSession, data_dir: str, maps: Collection[str] = ("info.players",)
) -> DataFrame:
    """Count the values, documents and null tokens for each JSON path and type in ``match_raw``.

    Objects at the paths in ``maps`` are treated as maps, with their keys shown as ``*``.
    Documents are deduplicated after counting, when the rows are small.
    """
    raw = spread(read_table(spark, data_dir, MATCH_RAW))
    counts = concat(
        *(_path_counter(name, maps)(name) for name in ("meta", "info", "innings"))
    )
    return (
        raw.select(*RECORD_KEY, counts.alias("counts"))
        .distinct()
        # A plain inline would make Spark add a size filter that evaluates the UDF again.
        .select(inline_outer("counts"))
        .dropna()
        .groupBy("json_path", "kind")
        .agg(
            F.sum("value_count").alias("value_count"),
            count("*").alias("documents"),
            F.sum("null_tokens").alias("null_tokens"),
        )
    )
