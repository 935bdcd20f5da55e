"""Cheap estimates of matrix products that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from matrixframe.functions.numeric import hashed_uniform, inner_product
from matrixframe.operators.tall import transposed_product
from matrixframe.plans.skew import Lookup, salted_join
from matrixframe.plans.workspace import materialize, materialize_with_metrics

# 2 ** 14 registers give a standard error of 0.8%. Sketches of short rows stay small and nearly exact.
_SKETCH_BITS = 14


def estimate_product_size(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return one row of size statistics for the product of two Entries, at a cost linear in the input size.

    ``multiplications`` is exact, as are ``heaviest_k``, the inner index with the most multiplications, and its count,
    ``heaviest_work``. ``cells_estimate`` comes from HyperLogLog sketches: the columns of a product row are the union
    of the columns of the rows of B that it joins with.
    """
    tagged_entries = a.selectExpr("true AS is_a", "i", "j").union(
        b.selectExpr("false", "i", "j")
    )
    cells = materialize(
        tagged_entries.distinct().selectExpr("*", "if(is_a, j, i) AS k")
    )

    b_sketches = (
        cells.where("NOT is_a")
        .groupBy("k")
        .agg(hll_sketch_agg("j", _SKETCH_BITS).alias("sketch"))
    )
    joined = salted_join(cells.where("is_a"), b_sketches, ["k"], spread_by="i")
    row_sizes = joined.groupBy("i").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("cells")
    )

    work_per_k = (
        cells.groupBy("k")
        .agg(expr("count_if(is_a) * count_if(NOT is_a) AS work"))
        .where("work > 0")
    )
    return work_per_k.unionByName(row_sizes, allowMissingColumns=True).selectExpr(
        "coalesce(sum(work), 0) AS multiplications",
        "max_by(k, struct(work, -k)) AS heaviest_k",
        "coalesce(max(work), 0) AS heaviest_work",
        "coalesce(sum(cells), 0) AS cells_estimate",
    )


def estimate_transposed_product(
    left: DataFrame,
    right: DataFrame,
    left_width: int,
    right_width: int,
    samples: int,
    seed: int = 0,
) -> DataFrame:
    """Return an unbiased estimate of ``tall.transposed_product`` from about ``samples`` deduplicated row pairs.

    A pair's sampling probability grows with the product of its two norms, so the expected Frobenius error is at most
    ``1 / sqrt(samples)`` times the product of the matrices' Frobenius norms (Drineas, Kannan and Mahoney). Only each
    row's norm is shuffled, not the full row. The result is exact if there are at most ``samples`` pairs.
    """
    left_sq_norms = left.select(
        "i", inner_product("vec", "vec", left_width).alias("a"), lit(0.0).alias("b")
    )
    right_sq_norms = right.select(
        "i", lit(0.0), inner_product("vec", "vec", right_width)
    )
    pairs = (
        left_sq_norms.union(right_sq_norms)
        .groupBy("i")
        .agg(expr("sqrt(max(a)) * sqrt(max(b)) AS weight"))
    )
    weights, totals = materialize_with_metrics(
        pairs.where("weight > 0"), size=count("*"), weight=F.sum("weight")
    )
    scale = greatest(
        lit(1.0),
        (totals["weight"] / samples if totals["size"] > samples else 0.0)
        / col("weight"),
    )
    sample = Lookup.of(
        weights.where(hashed_uniform(seed, "i") * scale < 1).select(
            "i", scale.alias("scale")
        ),
        ["i"],
    )

    left, right = (
        sample.join(rows, spread_by="i").dropDuplicates(["i"]) for rows in (left, right)
    )
    scaled = left.selectExpr("i", "transform(vec, x -> x * scale) AS vec")
    return transposed_product(scaled, right, left_width, right_width)
