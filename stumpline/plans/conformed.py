"""Load a table whose string columns have length limits, as in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stumpline.functions.dates import is_before
from stumpline.functions.scoring import total
from stumpline.operators.constraints import with_reject_reason
from stumpline.operators.documents import with_match_id
from stumpline.operators.stages import union_all
from stumpline.plans.backfill import MIDPOINT
from stumpline.plans.facts import MISSING_VALUE_PLACEHOLDER
from stumpline.schemas import DELIVERIES, DELIVERY_FACT, TableSpec, columns_of_type
from stumpline.sources.tables import Table, read_table
from stumpline.warehouse import Warehouse

CONFORMED_DELIVERIES = TableSpec(
    "exports",
    "conformed_deliveries",
    {
        "match_id": "bigint",
        "over_no": "int",
        **columns_of_type("bigint", "runs", "extra_runs"),
        **columns_of_type("string", *DELIVERY_FACT.widths),
    },
    widths=DELIVERY_FACT.widths,
)


def append_conformed(table: Table, df: DataFrame) -> None:
    """Append the rows that satisfy the table's constraints as one load.

    Invalid rows go to its rejects table, untruncated and with a reason that names the column.
    """
    load = table.next_load()
    validated_df = with_reject_reason(df, table.spec).withColumn(
        "load", lit(load.number)
    )
    table.write_checked(validated_df, [load])


def delivery_conformed_append(
    spark: SparkSession, data_dir: str, root: str | None = None, cutoff: str = MIDPOINT
) -> DataFrame:
    """Append deliveries in two loads split at ``cutoff``; return appended and rejected counts per match."""
    target = Warehouse(spark, root).table(CONFORMED_DELIVERIES)
    defaults = {
        "extra_runs": 0,
        **dict.fromkeys(target.spec.widths, MISSING_VALUE_PLACEHOLDER),
    }
    deliveries_df = with_match_id(read_table(spark, data_dir, DELIVERIES)).fillna(
        defaults
    )
    is_before_cutoff = is_before("stg_modified_ts", cutoff)
    append_conformed(target, deliveries_df.where(is_before_cutoff))
    append_conformed(target, deliveries_df.where(~is_before_cutoff))

    is_appended = col("reason").isNull()
    return (
        union_all([target.rows(), target.rejects.rows()])
        .groupBy("match_id")
        .agg(
            count_if(is_appended).alias("appended_rows"),
            count("reason").alias("rejected_rows"),
            total("extra_runs", is_appended).alias("extra_runs"),
        )
    )
