"""One round of distributed prefix doubling, implemented in Spark SQL.

The *rank* of a suffix at depth ``h`` is the position of the earliest suffix with the same first ``h`` bytes. A round
pairs each rank with the rank ``offset`` bytes later and ranks the pairs, giving the ranks at depth ``h + offset``.
Suffixes that have become unique are dropped.

Within a repeated substring, position and rank increase together, so ranks are run-length encoded: one row
``(passage, position, rank, length)`` represents ``length`` suffixes. A round's cost scales with runs, not bytes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    col,
    collect_list,
    count,
    expr,
    get,
    last,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matrixframe.llm.columns import bind_once
from matrixframe.plans.skew import salted_join
from matrixframe.plans.workspace import materialize_and_release

# Pairs are ranked in buckets (``cell``) of this size. A bucket has fewer than CELL^2 distinct runs, regardless of skew.
CELL = 256


def double_prefixes(ranks: DataFrame, offset: int) -> DataFrame:
    """Extend materialized rank runs of depth at least ``offset`` by another ``offset`` bytes. Releases ``ranks``."""
    pairs = materialize_and_release(
        _split_runs_by_bucket(_build_rank_pairs(ranks, offset)), ranks
    )
    distinct_runs = pairs.groupBy("gap", "cell", "low", "high").agg(
        F.min("lead").alias("lead"), count("*").alias("count")
    )
    buckets = distinct_runs.groupBy("gap", "cell").agg(
        collect_list(struct("low", "high", "lead", "count")).alias("runs")
    )
    earliest = buckets.select(
        "gap", "cell", _find_earliest_duplicates(col("runs")).alias("earliest")
    )
    joined = salted_join(pairs, earliest, ["gap", "cell"], spread_by="lead")
    overlaps = joined.withColumn(
        "piece", expr("explode(filter(earliest, e -> e.low < high AND e.high > low))")
    )
    reranked = overlaps.selectExpr(
        "passage",
        "greatest(low, piece.low) + lead AS position",
        "greatest(low, piece.low) + piece.lead AS rank",
        "least(high, piece.high) - greatest(low, piece.low) AS length",
    )
    return materialize_and_release(reranked, pairs)


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Intersect the runs with a copy shifted back by ``offset``, using a sorted sweep over both.

    Each output row covers ``length`` consecutive suffixes. The first is at position ``rank + lead`` and has the rank
    pair ``(rank, rank + gap)``.
    """
    events = ranks.selectExpr(
        "passage",
        f"""stack(2,
            position, struct(position + length AS end, rank - position AS shift), NULL,
            position - {offset}, NULL, struct(position + length - {offset} AS end, rank - position + {offset} AS shift)
        ) AS (position, own, ahead)""",
    )
    running_window = (
        Window.partitionBy("passage")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = events.withColumns(
        {
            side: last(side, ignorenulls=True).over(running_window)
            for side in ("own", "ahead")
        }
    )
    return forward_filled.where(
        "own.end > position AND ahead.end > position"
    ).selectExpr(
        "passage",
        "position + own.shift AS rank",
        "ahead.shift - own.shift AS gap",
        "-own.shift AS lead",
        "least(own.end, ahead.end) - position AS length",
    )


def _split_runs_by_bucket(pairs: DataFrame) -> DataFrame:
    """Split runs where the pair's first rank crosses a bucket boundary. Each row covers first ranks ``[low, high)``."""
    exploded = pairs.withColumn(
        "cell",
        expr(f"explode(sequence(rank div {CELL}, (rank + length - 1) div {CELL}))"),
    )
    bounds = (
        f"greatest(rank, cell * {CELL}) AS low",
        f"least(rank + length, (cell + 1) * {CELL}) AS high",
    )
    return exploded.selectExpr("passage", "gap", "cell", "lead", *bounds)


def _find_earliest_duplicates(runs: Column) -> Column:
    """Return a bucket's intervals ``(low, high, lead)`` of duplicate pairs; ``lead`` locates the earliest occurrence."""

    def build_boundary(rank: Column) -> Column:
        covering_runs = F.filter(
            runs, lambda run: (run.low <= rank) & (rank < run.high)
        )
        lead = bind_once(
            covering_runs,
            lambda c: when(
                (size(c) > 1) | (array_max(c["count"]) > 1), array_min(c.lead)
            ),
        )
        return struct(rank.alias("low"), lead.alias("lead"))

    def filter_change_points(boundaries: Column) -> Column:
        return F.filter(
            boundaries,
            lambda boundary, i: ~boundary.lead.eqNullSafe(get(boundaries, i - 1).lead),
        )

    def build_intervals(boundaries: Column) -> Column:
        intervals = transform(
            boundaries,
            lambda boundary, i: boundary.withField("high", get(boundaries, i + 1).low),
        )
        return F.filter(intervals, lambda interval: interval.lead.isNotNull())

    boundaries = transform(sort_array(array_union(runs.low, runs.high)), build_boundary)
    return bind_once(bind_once(boundaries, filter_change_points), build_intervals)
