"""Groups of similar entities by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_groups(rows: DataFrame, features: list[str], k: int = 5, order_by: str | None = None, restarts: int = 5, partitions: int = 8) -> DataFrame:
    """``rows`` with a ``cluster`` from 0 to k - 1, by k-means over ``features`` scaled to mean 0 and deviation 1.

    Seeds are drawn by their distance from earlier ones, ``restarts`` times; the attempt with the smallest summed squared
    distance counts. Equal feature rows are one weighted point, in an order that only their values decide: the result does not
    depend on the order of ``rows``. Clusters are numbered by their mean of ``order_by`` (the first feature unless
    given). With at most ``k`` distinct points each is a cluster of its own. A constant feature counts as 0. Rows with a null
    feature must be left out before.
    """
    scales = rows.agg(*[f for i, c in enumerate(features) for f in (F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}"))]).first()
    # A deviation that is nothing but rounding is that of a constant.
    spread = [s if (s := scales[f"s{i}"]) and s > 1e-12 * abs(scales[f"m{i}"]) else None for i in range(len(features))]
    level = [((F.col(c) - scales[f"m{i}"]) / spread[i] if spread[i] else F.lit(0.0)).alias(f"_z{i}") for i, c in enumerate(features)]
    z = [f"_z{i}" for i in range(len(features))]
    levelled = rows.select("*", *level)
    points = (levelled.groupBy(*z).agg(F.count("*").cast("double").alias("_n")).repartition(partitions, *z).sortWithinPartitions(*z).persist())
    if points.count() <= k:
        # At most k rows.
        placed = points.select(*z, F.monotonically_increasing_id().cast("string").alias("_group"))
        found = levelled.join(F.broadcast(placed), z)
    else:
        vectors = VectorAssembler(inputCols=z, outputCol="_point")
        fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="_point", weightCol="_n", predictionCol="_group").fit(vectors.transform(points))
                for seed in range(restarts)]
        best = min(fits, key=lambda f: f.summary.trainingCost)
        found = best.transform(vectors.transform(levelled)).drop("_point")
    points.unpersist()
    means = sorted((r["m"], r["_group"]) for r in found.groupBy("_group").agg(F.avg(order_by or features[0]).alias("m")).collect())
    numbers = F.create_map(*[F.lit(v) for i, (_, group) in enumerate(means) for v in (group, i)]) if means else F.lit(None)
    return found.withColumn("cluster", (numbers[F.col("_group")] if means else numbers).cast("int")).select(*rows.columns, "cluster")


def with_evolution(results: DataFrame, year: int) -> DataFrame:
    """Rows of ``year`` that have a gap to their target and a row in the year before: rate, gap and change of the rate."""
    before = results.where(F.col("year") == year - 1).select("municipality_id", F.col("literacy_rate").alias("_before"))
    return (results.where((F.col("year") == year) & F.col("gap_municipality").isNotNull()).join(before, "municipality_id")
            .select("municipality_id", "state_code", "region", "literacy_rate", "gap_municipality", (F.col("literacy_rate") - F.col("_before")).alias("evolution")))
