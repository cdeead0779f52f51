"""Small live tables maintained from streams with late, out-of-order or duplicate rows.

Matches can arrive arbitrarily late, so there are no watermarks and state never
expires. Instead, state is limited to one entry per innings, match, document or week.
The recommended settings store it in RocksDB, off the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    octet_length,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.dates import week_start, seconds_between
from stumpline.functions.scoring import (
    ball_sort_key,
    ball_score,
    is_ball,
    is_wicket,
    total,
)
from stumpline.operators.balls import POSITION_BIT_EXPR
from stumpline.operators.documents import (
    DOCUMENT_KEY,
    RECORD_KEY,
    VERSION_ORDER,
    filter_with_match_id,
)
from stumpline.operators.lookups import broadcast_if_small
from stumpline.operators.stages import checkpoint, union_all, use_small_tasks
from stumpline.reports.teams import explode_by_team
from stumpline.schemas import TableSpec, columns_of_type
from stumpline.sources.tables import Load, Table
from stumpline.sources.upserts import MergeOnReadTable
from stumpline.streaming.runs import EVERY_THREE_MINUTES, start_upsert_stream
from stumpline.warehouse import Curated, Warehouse

_BACKDATED_AFTER_SECONDS = 24 * 60 * 60
_RECORD_KEY = {"stg_file_name": "string", "stg_file_row_number": "bigint"}
_RESULT_COLUMNS = {
    **columns_of_type("string", "first_team", "second_team", "winner"),
    "event_date": "date",
}
_MATCH_LEDGER = TableSpec(
    "live", "match_ledger", {"match_id": "bigint", **_RESULT_COLUMNS, "sign": "int"}
)
_COUNT_CONDITIONS = {
    "played": "true",
    "won": "winner = team",
    "lost": "winner = opponent",
}
_LAST_DATE_EXPR = "max(if(played > 0, event_date, NULL)) AS last_date"
# The scoreboard bitmaps cover 128 overs and up to seven runs per ball.
_WORDS = 16
_SCORE_BITS = 3


def _live_table(
    warehouse: Warehouse,
    name: str,
    key_columns: dict[str, str],
    value_columns: dict[str, str],
) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.table(TableSpec("live", name, key_columns | value_columns)),
        tuple(key_columns),
    )


def scoreboard(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the live table of scores per document and innings."""
    key_columns = {**_RECORD_KEY, "innings_pos": "int", "team": "string"}
    value_columns = {
        **columns_of_type("bigint", "balls", "score", "wickets"),
        "last_over": "int",
    }
    return _live_table(warehouse, "scoreboard", key_columns, value_columns)


def start_scoreboard(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = EVERY_THREE_MINUTES
) -> StreamingQuery:
    """Start the query that updates ``scoreboard`` from a stream of delivery rows.

    The state of an innings is a set of bitmaps with one bit per ball position and three
    for its score, so duplicate rows have no effect. Only wickets and the rare balls
    that overflow the bitmaps are stored individually.
    """
    # collect_set makes each task sort its part of the batch, so limit task size for large backlogs.
    use_small_tasks(deliveries.sparkSession)
    score = ball_score()
    fits_bitmap = col("over_pos").between(0, 8 * _WORDS - 1) & col("ball_pos").between(
        0, 7
    )
    fits_bitmap &= score.between(0, 2**_SCORE_BITS - 1)
    encoded_df = deliveries.select(
        *RECORD_KEY,
        "innings_pos",
        col("country").alias("team"),
        "over_no",
        score.alias("score"),
        when(is_ball() & fits_bitmap, expr("over_pos div 8")).alias("word"),
        expr(POSITION_BIT_EXPR).alias("bit"),
        when(
            is_ball() & ~fits_bitmap, struct(ball_sort_key(), score.alias("score"))
        ).alias("rare"),
        when(is_wicket(), struct(ball_sort_key(), "wicket_pos")).alias("wicket"),
    )

    def bit_count_expr(condition: str) -> str:
        words = (
            f"bit_or(if(word = {n} AND {condition}, bit, 0))" for n in range(_WORDS)
        )
        return " + ".join(f"bit_count({word})" for word in words)

    bit_plane_exprs = (
        f"{2**n} * ({bit_count_expr(f'bit_get(score, {n}) = 1')})"
        for n in range(_SCORE_BITS)
    )
    overflow_runs_expr = (
        "aggregate(collect_set(rare), 0L, (runs, ball) -> runs + ball.score)"
    )
    innings_df = encoded_df.groupBy(*RECORD_KEY, "innings_pos", "team").agg(
        expr(f"{bit_count_expr('true')} + size(collect_set(rare)) AS balls"),
        expr(f"{' + '.join(bit_plane_exprs)} + {overflow_runs_expr} AS score"),
        size(collect_set("wicket")).alias("wickets"),
        F.max("over_no").alias("last_over"),
    )
    target = scoreboard(warehouse)
    return start_upsert_stream(target.table, innings_df, target.upsert, every)


def team_results(warehouse: Warehouse) -> DataFrame:
    """Return the current results of every team with at least one match played."""
    return _team_results(warehouse).read().where(col("played") > 0)


def _team_results(warehouse: Warehouse) -> MergeOnReadTable:
    value_columns = {
        **columns_of_type("bigint", "played", "won", "lost"),
        "last_date": "date",
    }
    return _live_table(warehouse, "team_results", {"team": "string"}, value_columns)


def start_team_results(
    warehouse: Warehouse, headers: DataFrame, every: str | None = EVERY_THREE_MINUTES
) -> StreamingQuery:
    """Start the query that updates ``team_results`` from a stream of match headers.

    Matches are deduplicated to their earliest document. If that document arrives late,
    it supersedes the one already counted, which may list different teams. Matches are
    therefore appended to a ledger whose ``sign`` column retracts superseded documents.
    Each batch's entries are added to the stored results. Ledger history is queried only
    when a match is received again or a team's latest match is retracted.
    """
    ledger = warehouse.table(_MATCH_LEDGER)
    results = _team_results(warehouse)

    def upsert(batch_df: DataFrame, load: Load) -> None:
        changed_df = checkpoint(
            batch_df.selectExpr("match_id", "first.*", "sendings", "1 AS sign")
        )
        if load.number > ledger.last_load():
            ledger.write(_new_ledger_entries(ledger, changed_df), load)
        results.upsert(_apply_ledger_load(results, ledger, load), load)
        if load.number % results.compact_after == 0:
            ledger.compact(load.number - 1)

    earliest = F.min(struct(*VERSION_ORDER, *_RESULT_COLUMNS)).alias("first")
    matches_df = (
        filter_with_match_id(headers)
        .groupBy("match_id")
        .agg(earliest, count("*").alias("sendings"))
    )
    return start_upsert_stream(results.table, matches_df, upsert, every)


def _new_ledger_entries(ledger: Table, changed_df: DataFrame) -> DataFrame:
    """Return entries for the changed matches, retracting their previous ones. Duplicates net to zero."""
    entries_df = changed_df.select("match_id", *_RESULT_COLUMNS, "sign")
    resent_ids_df = changed_df.where("sendings > 1").select("match_id")
    if resent_ids_df.isEmpty():
        return entries_df
    previous_df = ledger.rows().join(
        broadcast_if_small(resent_ids_df), "match_id", "left_semi"
    )
    deltas_df = previous_df.withColumn("sign", -col("sign")).unionByName(entries_df)
    return (
        deltas_df.groupBy("match_id", *_RESULT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign <> 0")
    )


def _daily_deltas(entries_df: DataFrame) -> DataFrame:
    """Aggregate ledger entries into deltas per team and day, which may be zero or negative."""
    totals = (
        total("sign", expr(condition)).alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return entries_df.groupBy("team", "event_date").agg(*totals)


def _apply_ledger_load(
    results: MergeOnReadTable, ledger: Table, load: Load
) -> DataFrame:
    """Add one ledger load to the stored results and return the rows of the affected teams."""
    deltas_df = _daily_deltas(explode_by_team(ledger.read([load.number])))
    affected_teams_df = broadcast_if_small(deltas_df.select("team").distinct())
    stored_df = results.latest(
        results.table.read().join(affected_teams_df, "team", "left_semi")
    )
    updated_df = checkpoint(
        union_all([deltas_df, stored_df.withColumnRenamed("last_date", "event_date")])
        .groupBy("team")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS),
            expr(_LAST_DATE_EXPR),
            expr("max(if(played < 0, event_date, NULL)) AS withdrawn"),
        )
    )
    needs_recompute = expr("nvl(withdrawn >= last_date, false)")
    stale_df = updated_df.where(needs_recompute)
    if stale_df.isEmpty():
        return updated_df
    history_df = explode_by_team(ledger.rows()).join(
        broadcast_if_small(stale_df.select("team")), "team"
    )
    last_dates_df = _daily_deltas(history_df).groupBy("team").agg(expr(_LAST_DATE_EXPR))
    recomputed_df = stale_df.drop("last_date").join(last_dates_df, "team", "left")
    return updated_df.where(~needs_recompute).unionByName(recomputed_df)


def landing_weeks(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the live table of weekly file volume and arrival delay."""
    value_columns = columns_of_type(
        "bigint", "files", "total_bytes", "backdated_files", "max_delay_seconds"
    )
    return _live_table(
        warehouse, "landing_weeks", {"week_start": "date"}, value_columns
    )


def start_landing_monitor(
    warehouse: Warehouse,
    landed_files: DataFrame,
    every: str | None = EVERY_THREE_MINUTES,
) -> StreamingQuery:
    """Start the query that updates ``landing_weeks`` from a stream of ``landed_files`` rows."""
    delay = seconds_between(col("modified_ts"), col("landed_ts"))
    week = week_start(col("landed_ts").cast("date")).alias("week_start")
    weekly_df = landed_files.groupBy(week).agg(
        count("*").alias("files"),
        F.sum(octet_length("file_text")).alias("total_bytes"),
        count_if(delay > _BACKDATED_AFTER_SECONDS).alias("backdated_files"),
        F.max(delay).alias("max_delay_seconds"),
    )
    target = landing_weeks(warehouse)
    return start_upsert_stream(target.table, weekly_df, target.upsert, every)


def document_readiness(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the live table of each document's completeness: ``ready``, ``waiting`` or ``orphan``."""
    value_columns = {
        **columns_of_type("boolean", "has_header", "has_roster", "has_deliveries"),
        "status": "string",
        "event_date": "date",
    }
    return _live_table(
        warehouse,
        "document_readiness",
        {"match_id": "bigint", **_RECORD_KEY},
        value_columns,
    )


def start_document_readiness(
    warehouse: Warehouse, streams: Curated, every: str | None = EVERY_THREE_MINUTES
) -> StreamingQuery:
    """Start the query that updates ``document_readiness`` from three independent streams.

    The streams are unioned and aggregated per document. A stream-stream join would keep
    every row in state, and could not report a missing part without a watermark.
    """
    # Each task holds one entry per document in its split, so limit task size for large backlogs.
    use_small_tasks(streams.headers.sparkSession)
    parts_df = union_all(
        [
            filter_with_match_id(streams.headers).selectExpr(
                *DOCUMENT_KEY, "'header' AS part", "event_date"
            ),
            filter_with_match_id(streams.roster).selectExpr(
                *DOCUMENT_KEY, "'roster' AS part"
            ),
            filter_with_match_id(streams.deliveries).selectExpr(
                *DOCUMENT_KEY, "'deliveries' AS part"
            ),
        ]
    )
    has_part = {
        part: bool_or(col("part") == part)
        for part in ("header", "roster", "deliveries")
    }
    status = (
        when(~has_part["header"], "orphan")
        .when(has_part["roster"] & has_part["deliveries"], "ready")
        .otherwise("waiting")
    )
    documents_df = parts_df.groupBy(*DOCUMENT_KEY).agg(
        *(flag.alias(f"has_{part}") for part, flag in has_part.items()),
        status.alias("status"),
        F.max("event_date").alias("event_date"),
    )
    target = document_readiness(warehouse)
    return start_upsert_stream(target.table, documents_df, target.upsert, every)
