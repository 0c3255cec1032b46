"""Exact global ranking without a single-partition window.

``RANK() OVER (ORDER BY v DESC)`` with no partition sends every row to one
task.  Here the rows are first collapsed to one row per distinct value with
its count (a partial aggregation, so a value shared by a third of the rows
costs nothing extra).  The distinct values are dealt to range partitions,
which are the buckets; each bucket is ranked by its own window, and the count
of rows in higher buckets is added.  The result is exact wherever the ranges
are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, buckets)
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(8, int(conf))


def value_counts_ranked(df: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """One row per distinct non-NULL ``value`` with its rank statistics.

    Columns: ``value``, ``cnt`` (rows holding it), ``greater`` (rows with a
    larger value), ``smaller`` (rows with a smaller value) and ``n_rows``
    (all non-NULL rows).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("cnt"))
    parts = counts.repartitionByRange(_bucket_count(df, buckets), value)
    bucketed = checkpointed(parts.withColumn("bucket", F.spark_partition_id()))

    # Rows per bucket: at most b rows, so one small ordered window is fine.
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("cnt").alias("bucket_rows"))
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bucket_rows").over(above), F.lit(0)).alias("rows_above"),
        F.sum("bucket_rows").over(Window.partitionBy()).alias("n_rows"),
    )

    inside = Window.partitionBy("bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("greater_inside", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
    joined = ranked.join(F.broadcast(offsets), "bucket")
    greater = (F.col("rows_above") + F.col("greater_inside")).cast("bigint")
    return joined.select(
        value,
        F.col("cnt").cast("bigint").alias("cnt"),
        greater.alias("greater"),
        (F.col("n_rows") - greater - F.col("cnt")).cast("bigint").alias("smaller"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + rows with a larger ``value`` (gaps after ties).

    NULL values rank after all others and share one rank.
    """
    stats = value_counts_ranked(df, value, buckets)
    non_null = df.where(F.col(value).isNotNull()).join(stats.select(value, "greater"), value, "inner")
    ranked = non_null.withColumn(rank_col, (F.col("greater") + 1).cast("bigint")).drop("greater")
    nulls = df.where(F.col(value).isNull())
    non_null_rows = df.select(F.count(F.col(value)).alias("n")).scalar()
    ranked_nulls = nulls.withColumn(rank_col, (non_null_rows + 1).cast("bigint"))
    return ranked.unionByName(ranked_nulls)
