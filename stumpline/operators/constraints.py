"""Validate DataFrames against the constraints declared in a ``TableSpec``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
)

from stumpline.functions.labels import first_matching_label
from stumpline.operators.stages import union_all
from stumpline.schemas import TableSpec


def exceeds_digits(value: Column, max_digits: int) -> Column:
    """Check whether an integer has more than ``max_digits`` digits, ignoring its sign."""
    return ~value.between(1 - 10**max_digits, 10**max_digits - 1)


def row_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when the rule is violated."""
    rules = {f"missing_{name}": col(name).isNull() for name in spec.required}
    for name, width in spec.widths.items():
        is_string = spec.columns[name] == "string"
        exceeds_width = (
            length(name) > width if is_string else exceeds_digits(col(name), width)
        )
        rules[f"too_wide_{name}"] = exceeds_width
    return rules


def with_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``reason`` column naming the first violated rule, or null for valid rows."""
    return df.withColumn("reason", first_matching_label(row_violation_conditions(spec)))


def count_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per required column with its ``null_count``, computed in a single pass."""
    null_aggs = (count_if(col(name).isNull()).alias(name) for name in spec.required)
    counts = df.agg(count("*").alias("row_count"), *null_aggs)
    return counts.unpivot(
        "row_count", list(spec.required), "column_name", "null_count"
    ).select(
        lit(spec.name).alias("table_name"), "column_name", "row_count", "null_count"
    )


def count_row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each not-null and width constraint, in a single pass."""
    rules = row_violation_conditions(spec)
    counts = df.agg(
        *(count_if(condition).alias(name) for name, condition in rules.items())
    )
    table_counts = counts.withColumn("table_name", lit(spec.name))
    return table_counts.unpivot("table_name", list(rules), "rule", "violations")


def key_violations(tables: Sequence[tuple[TableSpec, DataFrame]]) -> DataFrame:
    """Return the values that violate a primary key, or a foreign key between the given tables.

    ``violation`` is ``null_key``, ``duplicate`` or ``orphan``. Rows are pre-aggregated
    by key value before the join, so a hot key shuffles only one row per task.
    """
    primary_key_counts = union_all(
        _count_key_values(df, spec, {spec.primary_key: spec.name})
        for spec, df in tables
        if spec.primary_key
    )
    violation_type = first_matching_label(
        {"null_key": col("key_value").isNull(), "duplicate": col("row_count") > 1}
    )
    violations = primary_key_counts.withColumn("violation", violation_type).where(
        col("violation").isNotNull()
    )

    table_names = {spec.name for spec, _ in tables}
    foreign_key_counts = [
        _count_key_values(df, spec, foreign_keys)
        for spec, df in tables
        if (
            foreign_keys := {
                name: parent
                for name, parent in spec.foreign_keys.items()
                if parent in table_names
            }
        )
    ]
    if foreign_key_counts:
        non_null_keys = union_all(foreign_key_counts).where(
            col("key_value").isNotNull()
        )
        orphans = non_null_keys.join(
            primary_key_counts, ["parent", "key_value"], "left_anti"
        )
        violations = violations.unionByName(
            orphans.withColumn("violation", lit("orphan"))
        )
    return violations.select(
        "table_name", "column_name", "violation", "key_value", "row_count"
    )


def _count_key_values(
    df: DataFrame, spec: TableSpec, parent_by_column: Mapping[str, str]
) -> DataFrame:
    """Count the rows per value of each key column, in a single table scan."""
    key_cols = list(parent_by_column)
    parent_tables = list(parent_by_column.values())
    key_values = df.select(posexplode(array(*key_cols)).alias("key_no", "key_value"))
    counts = key_values.groupBy("key_no", "key_value").count()
    return counts.select(
        lit(spec.name).alias("table_name"),
        get(lit(key_cols), "key_no").alias("column_name"),
        get(lit(parent_tables), "key_no").alias("parent"),
        "key_value",
        col("count").alias("row_count"),
    )
