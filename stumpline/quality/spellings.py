"""Group the spelling variants of each venue under a canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    struct,
    substring_index,
    trim,
)

from stumpline.operators.documents import RECORD_KEY
from stumpline.operators.lookups import join_null_safe
from stumpline.schemas import MATCH_DETAILS
from stumpline.sources.tables import read_table


def venue_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue and city to the most frequent spelling of that venue in that city.

    Spellings are grouped if they differ only in case, surrounding spaces or text after a comma.
    """
    spellings = (
        read_table(spark, data_dir, MATCH_DETAILS)
        .where(col("venue").isNotNull())
        .groupBy("venue", "city")
        .agg(count_distinct(*RECORD_KEY).alias("documents"))
        .withColumn("stem", lower(trim(substring_index("venue", ",", 1))))
    )
    canonical_venues = spellings.groupBy("stem", "city").agg(
        count("*").alias("spellings"),
        F.min(struct(-col("documents"), "venue"))["venue"].alias("canonical_venue"),
    )
    return join_null_safe(spellings, canonical_venues, ["stem", "city"]).drop("stem")
