"""Incremental daily click counts that handle late-arriving clicks and corrected impressions."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    struct,
)

from matrixframe.operators.clicks import IMPRESSION_ID
from matrixframe.plans.workspace import (
    release_materialized,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from matrixframe.sources import files
from matrixframe.sources.keyed_table import REMOVED_COL, KeyedTable

SHOWN_WEEK_PARTITION_EXPR = "unix_date(shown_on) div 7"

# Ids are monotonically increasing, so each load touches only a few range partitions.
_ID_RANGE_PARTITION_EXPR = f"{IMPRESSION_ID} div {1 << 24}"

_DAILY_AD_KEYS = ("shown_on", "ad_id")
_COUNTS_SCHEMA = (
    "shown_on date, ad_id string, impressions bigint, clicked bigint, rate double"
)
_IMPRESSION_TYPE = "struct<log_seq: bigint, shown_on: date, ad_id: string>"
_STATES_TYPE = (
    f"array<struct<load_week: date, showing: {_IMPRESSION_TYPE}, clicked: boolean>>"
)

# Computes an impression's state as of the end of each load week in its `records`.
_STATES_FROM_RECORDS_EXPR = """
transform(array_sort(array_distinct(records.load_week)), week -> named_struct(
    'load_week', week,
    'showing', array_max(filter(records, record -> record.load_week <= week).showing),
    'clicked', exists(records, record -> record.load_week <= week AND record.clicked)))
"""


def add_counts(
    table: KeyedTable, version: int, increments: DataFrame, shown: str
) -> bool:
    """Increment the ``shown`` and ``clicked`` columns and recompute ``rate``. Keys where both reach 0 are deleted."""
    if table.has(version):
        return False
    sum_exprs = F.sum(shown).alias(shown), F.sum("clicked").alias("clicked")
    deltas = materialize(
        increments.groupBy(*table.keys)
        .agg(*sum_exprs)
        .where(f"{shown} <> 0 OR clicked <> 0")
    )
    existing = table.lookup(deltas.select(*table.keys)).select(*deltas.columns)
    totals = deltas.union(existing).groupBy(*table.keys).agg(*sum_exprs)
    derived_exprs = (
        f"try_divide(clicked, {shown}) AS rate",
        f"{shown} = 0 AND clicked = 0 AS {REMOVED_COL}",
    )
    table.commit(version, totals.selectExpr("*", *derived_exprs))
    release_materialized(deltas)
    return True


def summarize_weeks(impression_log: DataFrame, click_log: DataFrame) -> DataFrame:
    """Return the latest impression (``showing``) and a ``clicked`` flag per ``load_week`` and impression id.

    ``load_week`` is the Monday of the week containing ``logged_at``.
    """
    week_expr = "trunc(to_date(logged_at), 'week') AS load_week"
    impressions = impression_log.selectExpr(
        week_expr,
        IMPRESSION_ID,
        "struct(log_seq, to_date(shown_at) AS shown_on, ad_id) AS showing",
    )
    records = impressions.unionByName(
        click_log.selectExpr(week_expr, IMPRESSION_ID), allowMissingColumns=True
    )
    return records.groupBy("load_week", IMPRESSION_ID).agg(
        expr("max(showing) AS showing"), expr("any(showing IS NULL) AS clicked")
    )


class DailyClickCounts:
    """Maintains ``impressions`` and ``clicked`` counts per ``shown_on`` and ``ad_id``, with one version per load.

    A state table holds each impression's state as of every week it appears in. A load updates only the ids it contains
    and applies the resulting deltas to the counts, so earlier logs are never rescanned. A third table stores those
    deltas by week. A week may be reloaded with more records, or loaded in parts, even after later weeks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._merged = files.join(path, "merged")
        state_schema = (
            f"{IMPRESSION_ID} bigint, states {_STATES_TYPE}, old_states {_STATES_TYPE}"
        )
        self._ids = KeyedTable(
            spark,
            files.join(path, "impressions"),
            state_schema,
            (IMPRESSION_ID,),
            _ID_RANGE_PARTITION_EXPR,
        )
        delta_schema = f"load_week date, {_COUNTS_SCHEMA}"
        delta_keys = ("load_week", *_DAILY_AD_KEYS)
        self._moves = KeyedTable(
            spark,
            files.join(path, "moves"),
            delta_schema,
            delta_keys,
            SHOWN_WEEK_PARTITION_EXPR,
        )
        self.counts = KeyedTable(
            spark,
            files.join(path, "counts"),
            _COUNTS_SCHEMA,
            _DAILY_AD_KEYS,
            SHOWN_WEEK_PARTITION_EXPR,
        )

    def merge_logs(
        self, impression_log: DataFrame, click_log: DataFrame
    ) -> list[dt.date]:
        """Merge both logs week by week, oldest first, and return the week start dates (Mondays).

        The logs may contain only new records or the full history. Weeks already merged with the same checksum are skipped.
        """
        summary = summarize_weeks(impression_log, click_log)
        staging_path = new_scratch_path(self._spark, "weekly-loads")
        summary.write.partitionBy("load_week").parquet(staging_path)
        weekly_loads = self._spark.read.schema(summary.schema).parquet(staging_path)
        checksum_expr = expr(
            f"hex(bit_xor(xxhash64({IMPRESSION_ID}, showing, clicked)))"
        )
        week_checksums = sorted(
            weekly_loads.groupBy("load_week").agg(checksum_expr).collect()
        )
        for week, checksum in week_checksums:
            marker_path = files.join(self._merged, f"{week}-{checksum}")
            if not files.exists(self._spark, marker_path):
                self.merge_load(week, weekly_loads.where(col("load_week") == week))
                files.mark(self._spark, marker_path)
        return [week for week, _ in week_checksums]

    def merge_load(self, load_date: dt.date, batch: DataFrame) -> None:
        """Merge one batch of ``(impression_id, showing, clicked)``. This operation is idempotent."""
        batch = batch.where(f"{IMPRESSION_ID} IS NOT NULL")
        existing = self._ids.lookup(batch.select(IMPRESSION_ID)).selectExpr(
            IMPRESSION_ID, "states AS old_states"
        )
        record = array(struct(lit(load_date), "showing", "clicked")).cast(_STATES_TYPE)
        merged = batch.join(existing, IMPRESSION_ID, "left").withColumn(
            "records", coalesce(concat("old_states", record), record)
        )
        changed = merged.withColumn("states", expr(_STATES_FROM_RECORDS_EXPR)).where(
            "states IS DISTINCT FROM old_states"
        )
        version = (self._ids.last_version() or 0) + 1
        self._ids.commit(version, changed)
        run_concurrently(
            self._spark,
            *(
                partial(self._follow, table, version)
                for table in (self._moves, self.counts)
            ),
        )

    def states(self, load_dates: Sequence[dt.date]) -> DataFrame:
        """Return a snapshot of the counts and ``rate`` as of each given load, identified by ``load_week``."""
        snapshot_week = explode(array(*map(lit, load_dates)).cast("array<date>"))
        deltas = (
            self._moves.read()
            .withColumnRenamed("load_week", "moved_in")
            .withColumn("load_week", snapshot_week)
        )
        grouped_deltas = deltas.where("moved_in <= load_week").groupBy(
            "load_week", *_DAILY_AD_KEYS
        )
        counts = grouped_deltas.agg(
            F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked")
        )
        return counts.where("impressions > 0").selectExpr(
            "*", "clicked / impressions AS rate"
        )

    def _follow(self, table: KeyedTable, version: int) -> None:
        """Apply pending changes from the state table to ``table``.

        Each state is valid from its own week until the next state's week. Old states are retracted with a negative sign.
        """
        changes = self._ids.history(table.last_version())
        signed_states = changes.selectExpr(
            "stack(2, 1, states, -1, old_states) AS (sign, states)"
        )
        exploded = signed_states.selectExpr(
            "*", "posexplode(states) AS (k, state)"
        ).where("state.showing.shown_on IS NOT NULL")
        interval_expr = "stack(2, sign, state.load_week, -sign, get(states, k + 1).load_week) AS (impressions, load_week)"
        deltas = exploded.selectExpr(
            "state.showing.*", "state.clicked", interval_expr
        ).where("load_week IS NOT NULL")
        add_counts(
            table,
            version,
            deltas.withColumn("clicked", expr("if(clicked, impressions, 0)")),
            "impressions",
        )
