"""Stream-stream joins of an impression log with a click log.

A record is quarantined if its ID or event time is null, or if it was logged more than a day from its event time. Valid
records are stored in the Parquet table ``records``, and each micro-batch is joined against that full history. The
result is therefore independent of arrival order, batching and restarts.

If each log is known to arrive at most ``disorder`` out of logging order, passing that bound keeps the records in
Spark's state store instead, where watermarks evict them. Records that exceed the bound are dropped, and ``catch_up``
then fails on that run and every later one.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from matrixframe.functions.times import epoch_micros
from matrixframe.incremental.click_counts import SHOWN_WEEK_PARTITION_EXPR, add_counts
from matrixframe.incremental.click_join import (
    DAY_PARTITION_EXPR,
    HOUR_MICROS,
    IncrementalClickJoin,
)
from matrixframe.operators.clicks import IMPRESSION_ID
from matrixframe.session import bind_to_session
from matrixframe.sources import files
from matrixframe.sources.keyed_table import KeyedTable, RecordSet
from matrixframe.streaming.runner import (
    BatchAppendTable,
    StreamJob,
    append_to_table,
    commit_batches,
    read_appended_rows,
    deduplicate_within_batches,
)

MAX_LOGGING_GAP = dt.timedelta(hours=24)

# The stateful join salts the impressions of each ID and hour into this many buckets, and replicates clicks to each.
JOIN_SALT_BUCKETS = 4

_MATCH_COLUMNS = (IMPRESSION_ID, "referrer", "ad_id", "delay_us")
_MATCH_SCHEMA = (
    f"{IMPRESSION_ID} bigint, referrer string, ad_id string, delay_us bigint"
)

# With increasing IDs a batch touches only a few partitions. With random IDs the modulus caps the partition count.
_ID_RANGE_PARTITION_EXPR = f"pmod({IMPRESSION_ID} div {1 << 24}, 32)"


def match_clicks(
    impression_log: DataFrame,
    click_log: DataFrame,
    folder: str,
    disorder: dt.timedelta | None = None,
) -> StreamJob:
    """Append each distinct ``(impression_id, referrer, ad_id, delay_us)`` to ``matches``, for delays up to an hour.

    Duplicate matches can occur arbitrarily far apart, so their keys are retained indefinitely even with ``disorder``.
    """
    if disorder is None:
        return _match_out_of_order(impression_log, click_log, folder)
    impressions = _deduplicate_valid_records(
        impression_log, "shown_at", ["referrer", "ad_id"], disorder
    )
    joined = _join_within_hour(
        impressions,
        _deduplicate_valid_records(click_log, "clicked_at", [], disorder),
        "inner",
    )
    delay_expr = "unix_micros(clicked_at) - unix_micros(shown_at) AS delay_us"
    matches = joined.selectExpr(
        IMPRESSION_ID, "referrer", "ad_id", delay_expr
    ).distinct()
    writers = [
        append_to_table(matches, folder, "matches"),
        _quarantine_invalid_records(impression_log, click_log, folder),
    ]
    return StreamJob(
        matches.sparkSession,
        writers,
        lambda: read_appended_rows(matches, folder, "matches"),
        folder,
    )


def hourly_click_rates(
    impression_log: DataFrame,
    click_log: DataFrame,
    folder: str,
    disorder: dt.timedelta | None = None,
) -> StreamJob:
    """Maintain the click-through rate per ad and UTC hour in ``rates``.

    ``showings`` counts impressions, ``clicked`` counts those clicked within an hour, and ``rate`` is their ratio.
    Impressions and clicks are counted on arrival, so results do not wait for a watermark to close the hour.
    """
    spark = impression_log.sparkSession
    schema = "ad_id string, shown_on date, hour_of_day int, showings bigint, clicked bigint, rate double"
    table = KeyedTable(
        spark,
        files.join(folder, "rates"),
        schema,
        ("ad_id", "shown_on", "hour_of_day"),
        SHOWN_WEEK_PARTITION_EXPR,
    )
    if disorder is None:
        return _count_out_of_order(impression_log, click_log, folder, table)

    impressions = _deduplicate_valid_records(
        impression_log, "shown_at", ["ad_id"], disorder
    )
    clicked = _join_within_hour(
        impressions,
        _deduplicate_valid_records(click_log, "clicked_at", [], disorder),
        "left_semi",
    )
    increments = _build_count_increments(impressions, clicked, "unix_micros(shown_at)")

    def commit_batch(batch_id: int, batch_df: DataFrame) -> bool:
        return add_counts(table, batch_id, batch_df, "showings")

    writers = [
        commit_batches(increments, folder, "rates", commit_batch, mode="append"),
        _quarantine_invalid_records(impression_log, click_log, folder),
    ]
    return StreamJob(spark, writers, table.read, folder)


def _match_out_of_order(
    impression_log: DataFrame, click_log: DataFrame, folder: str
) -> StreamJob:
    spark = impression_log.sparkSession
    detail_cols = ["referrer", "ad_id"]
    click_join = IncrementalClickJoin(spark, files.join(folder, "records"), detail_cols)
    seen_matches = RecordSet(
        spark,
        files.join(folder, "matched"),
        _MATCH_SCHEMA,
        _MATCH_COLUMNS,
        _ID_RANGE_PARTITION_EXPR,
    )
    table = BatchAppendTable(spark, files.join(folder, "matches"), _MATCH_SCHEMA)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        _, joined = click_join.add(batch_id, batch_df, "inner")
        matches = joined.selectExpr(
            IMPRESSION_ID, *detail_cols, "clicked_us - time_us AS delay_us"
        ).distinct()
        table.commit(batch_id, seen_matches.add(batch_id, matches))

    writer = _apply_batches(
        _records(impression_log, click_log, detail_cols),
        folder,
        "matches",
        process_batch,
    )
    return StreamJob(
        spark,
        [writer, _quarantine_invalid_records(impression_log, click_log, folder)],
        table.read,
    )


def _count_out_of_order(
    impression_log: DataFrame, click_log: DataFrame, folder: str, table: KeyedTable
) -> StreamJob:
    spark = impression_log.sparkSession
    detail_cols = ["ad_id"]
    click_join = IncrementalClickJoin(spark, files.join(folder, "records"), detail_cols)
    schema = f"{IMPRESSION_ID} bigint, ad_id string, time_us bigint"
    seen_clicked = RecordSet(
        spark,
        files.join(folder, "clicked"),
        schema,
        (IMPRESSION_ID, "ad_id", "time_us"),
        DAY_PARTITION_EXPR,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        impressions, clicked = click_join.add(batch_id, batch_df, "left_semi")
        add_counts(
            table,
            batch_id,
            _build_count_increments(
                impressions, seen_clicked.add(batch_id, clicked), "time_us"
            ),
            "showings",
        )

    writer = _apply_batches(
        _records(impression_log, click_log, detail_cols), folder, "rates", process_batch
    )
    return StreamJob(
        spark,
        [writer, _quarantine_invalid_records(impression_log, click_log, folder)],
        table.read,
    )


def _records(
    impression_log: DataFrame, click_log: DataFrame, detail_cols: list[str]
) -> DataFrame:
    """Union the valid records of both logs into one stream with the schema ``IncrementalClickJoin`` expects."""

    def select_valid(
        log: DataFrame, event_time_col: str, *columns: str | Column
    ) -> DataFrame:
        return log.where(_is_valid_record(event_time_col)).select(
            IMPRESSION_ID, epoch_micros(event_time_col).alias("time_us"), *columns
        )

    impressions = select_valid(
        impression_log, "shown_at", lit(False).alias("is_click"), *detail_cols
    )
    clicks = select_valid(click_log, "clicked_at", lit(True).alias("is_click"))
    return impressions.unionByName(clicks, allowMissingColumns=True)


def _apply_batches(
    records: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    spark = records.sparkSession
    if files.exists(spark, files.join(folder, "checkpoints", name, "state", "*")):
        raise ValueError(
            f"{folder} has its records in Spark's state store; without a disorder, use a new folder"
        )

    def commit_batch(batch_id: int, batch_df: DataFrame) -> bool:
        # Use the outer session: the stream's is fixed at one shuffle partition per core, regardless of batch size.
        process_batch(batch_id, bind_to_session(batch_df, spark))
        return True

    return commit_batches(records, folder, name, commit_batch, mode="append")


def _build_count_increments(
    impressions: DataFrame, clicked: DataFrame, shown_us_expr: str
) -> DataFrame:
    ad_and_hour = ("ad_id", f"{shown_us_expr} div {HOUR_MICROS} AS hour")
    events = impressions.selectExpr(*ad_and_hour, "0 AS clicked").union(
        clicked.selectExpr(*ad_and_hour, "1")
    )
    return events.selectExpr(
        "*",
        "date_from_unix_date(int(hour div 24)) AS shown_on",
        "hour % 24 AS hour_of_day",
        "1 - clicked AS showings",
    )


def _is_valid_record(event_time_col: str) -> Column:
    within_max_gap = F.abs(col("logged_at") - col(event_time_col)) <= lit(
        MAX_LOGGING_GAP
    )
    return col(IMPRESSION_ID).isNotNull() & coalesce(within_max_gap, lit(False))


def _deduplicate_valid_records(
    log: DataFrame, event_time_col: str, detail_cols: list[str], disorder: dt.timedelta
) -> DataFrame:
    """Return the distinct valid records, with the event time converted to a watermarked timestamp."""
    event_time = timestamp_micros(epoch_micros(event_time_col))
    events = log.where(_is_valid_record(event_time_col)).select(
        IMPRESSION_ID, *detail_cols, event_time.alias(event_time_col)
    )
    events = deduplicate_within_batches(events, events.columns)
    # Allow twice the gap: one event may be MAX_LOGGING_GAP ahead of its logging time and the next as far behind.
    events = events.withWatermark(
        event_time_col,
        f"{int((2 * MAX_LOGGING_GAP + disorder).total_seconds()) + 1} seconds",
    )
    return events.dropDuplicates()


def _join_within_hour(impressions: DataFrame, clicks: DataFrame, how: str) -> DataFrame:
    """Join impressions to the clicks that follow within an hour.

    The join key includes the impression's hour and a salt, which spreads a hot ID over many tasks. Hot IDs are not
    known in advance on a stream, so all clicks are replicated. The click log is by far the smaller side.
    """
    click_hour = f"unix_micros(clicked_at) div {HOUR_MICROS}"
    replicated_clicks = clicks.selectExpr(
        f"{IMPRESSION_ID} AS click_id",
        "clicked_at",
        f"explode(array({click_hour} - 1, {click_hour})) AS probe",
    )
    condition = f"{IMPRESSION_ID} = click_id AND shown_hour = probe AND clicked_at BETWEEN shown_at AND shown_at + INTERVAL 1 HOUR"
    keyed_impressions = impressions.selectExpr(
        "*", f"unix_micros(shown_at) div {HOUR_MICROS} AS shown_hour"
    )
    keyed_impressions = keyed_impressions.withColumn(
        "lane", pmod(F.hash(*impressions.columns), lit(JOIN_SALT_BUCKETS))
    )
    replicated_clicks = replicated_clicks.withColumn(
        "probed_lane", expr(f"explode(sequence(0, {JOIN_SALT_BUCKETS - 1}))")
    )
    return keyed_impressions.join(
        replicated_clicks, expr(f"lane = probed_lane AND {condition}"), how
    )


def _quarantine_invalid_records(
    impression_log: DataFrame, click_log: DataFrame, folder: str
) -> DataStreamWriter:
    impressions = impression_log.where(~_is_valid_record("shown_at")).withColumn(
        "log", lit("impressions")
    )
    clicks = click_log.where(~_is_valid_record("clicked_at")).withColumn(
        "log", lit("clicks")
    )
    return append_to_table(
        impressions.unionByName(clicks, allowMissingColumns=True), folder, "set_aside"
    )
