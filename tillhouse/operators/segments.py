"""Customer segments: customers who buy alike, found by k-means.

A customer is a point of three measures: days since the last purchase,
number of receipts and revenue. Each is taken as a logarithm, so that a few
very large customers don't decide the result, and scaled to equal spread.
The centres are a small table of their own, with which customers can be
assigned later without a new search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import as_date

SEGMENTS = 5
# k-means finds a local optimum; the best of several starts is kept.
STARTS = 5
START_STEPS = 5
MAX_STEPS = 100
TOLERANCE = 1e-4

MEASURES = ("recency", "frequency", "value")


def customer_totals(receipts: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Receipts, revenue and last purchase of every identified customer in a date range."""
    in_range = F.col("transaction_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    return (
        receipts.where(in_range & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(24,2)").alias("revenue"),
            F.max("transaction_date").alias("last_purchase"),
        )
    )


def with_measures(totals: DataFrame, end: str | dt.date) -> DataFrame:
    """Add the three unscaled measures, as of the day ``end``."""
    days = F.greatest(F.datediff(F.lit(as_date(end)), "last_purchase"), F.lit(0))
    return totals.withColumns(
        {
            "recency": F.log1p(days.cast("double")),
            "frequency": F.log1p(F.col("receipts").cast("double")),
            "value": F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))),
        }
    )


def nearest(centres: list[list[float]], scales: list[tuple[float, float]]):
    """The index of the centre nearest to a row's scaled measures; the first of equally near ones."""
    scaled = [(F.col(m) - F.lit(mean)) * F.lit(factor) for m, (mean, factor) in zip(MEASURES, scales)]
    distances = [sum((x - F.lit(c)) * (x - F.lit(c)) for x, c in zip(scaled, centre)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(distances)]))["i"]


def find_centres(totals: DataFrame, end: str | dt.date, segments: int = SEGMENTS) -> DataFrame:
    """One row per segment: its number, its centre and the scale of each measure.

    ``totals`` is read many times; pass a stored table. Segments are numbered
    by their customers' mean revenue, highest first. There are fewer than
    ``segments`` if fewer customers differ, and none without customers.
    """
    points = with_measures(totals, end)
    stats = points.agg(*[f(m).alias(f"{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    fields = [f"{part}_{m}" for m in MEASURES for part in ("centre", "mean", "factor")]
    schema = "segment int, " + ", ".join(f"{f} double" for f in fields)
    if stats["avg_recency"] is None:
        return totals.sparkSession.createDataFrame([], schema)
    # A constant measure has no spread and is 0 for everybody.
    scales = [(stats[f"avg_{m}"], 1 / stats[f"stddev_pop_{m}"] if stats[f"stddev_pop_{m}"] > 1e-12 else 0.0) for m in MEASURES]
    scaled = [(F.col(m) - F.lit(mean)) * F.lit(factor) for m, (mean, factor) in zip(MEASURES, scales)]
    vectors = points.select(array_to_vector(F.array(*scaled)).alias("features")).persist()
    centres = [r["c"] for r in vectors.select(vector_to_array("features").alias("c")).distinct().limit(segments + 1).collect()]
    if len(centres) > segments:
        search = KMeans(k=segments, maxIter=MAX_STEPS, tol=TOLERANCE, initSteps=START_STEPS)
        models = [search.copy({search.seed: seed}).fit(vectors) for seed in range(STARTS)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        centres = [[float(x) for x in c] for c in best.clusterCenters()]
    vectors.unpersist()

    revenue = points.groupBy(nearest(centres, scales).alias("i")).agg(F.avg("revenue").alias("mean")).collect()
    order = [r["i"] for r in sorted(revenue, key=lambda r: (-r["mean"], r["i"]))]
    rows = [
        (number, *[v for c, (mean, factor) in zip(centres[i], scales) for v in (c, mean, factor)])
        for number, i in enumerate(order, 1)
    ]
    return totals.sparkSession.createDataFrame(rows, schema)


def assign_segments(totals: DataFrame, centres: DataFrame, end: str | dt.date) -> DataFrame:
    """Each customer with the segment whose centre is nearest, also customers the centres were not made from."""
    rows = centres.orderBy("segment").collect()
    if not rows:
        return totals.withColumn("segment", F.lit(None).cast("int"))
    scales = [(rows[0][f"mean_{m}"], rows[0][f"factor_{m}"]) for m in MEASURES]
    number = nearest([[r[f"centre_{m}"] for m in MEASURES] for r in rows], scales) + 1
    return with_measures(totals, end).select(*totals.columns, number.cast("int").alias("segment"))
