"""Streaming versions of the headline reports and of the order-line upsert.

Order lines arrive as Parquet files in a landing folder, in ``loaded_at``
order.  The aggregating and ingest streams:

* keep only valid lines and count each order_id once, in whatever order and
  however late its copies arrive; the ids seen are the stream's state, which
  grows with the table and is therefore kept in RocksDB, on disk, unless the
  session names another state store;
* aggregate with **no** watermark on the order date, so a line for an old
  month still revises that month however late it arrives;
* write, per micro-batch, only the groups that changed (``update`` mode)
  through ``foreachBatch`` into ``<output>/batch_id=<n>``.  A replayed batch
  overwrites its own folder, so a restart from the checkpoint neither loses
  nor doubles anything.  The current result is the newest row per key.

The upsert stream keeps no state: it merges each micro-batch into the stored
order lines, where the newest version per order_id wins.

Static tables (products, customers) are joined per micro-batch; the
planner broadcasts the catalogue where it is small, and the customer list is joined
only when the result is read, on per-customer state, so a large customer
table is never shuffled once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.functions.dates import month_label
from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators.cleaning import is_valid_line, line_failure
from tillroll.plans.tables import typed_lines, upsert_lines
from tillroll.session import RECOMMENDED_CONF, STATE_STORE, checkpointed
from tillroll.sources.store import TableStore, path_exists


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its result log."""

    checkpoint: str
    output: str
    quarantine: str | None = None


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, unless the session names a state store.

    A query takes its settings from the session when it starts, so the session's are put back after that.
    """
    if spark.conf.get(STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def order_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw order lines arriving as Parquet files in ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(schemas.RAW_ORDER_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def valid_unique_lines(stream: DataFrame) -> DataFrame:
    """Valid, typed lines, the first of each order_id."""
    return typed_lines(stream.where(is_valid_line())).dropDuplicates(["order_id"])


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output)
        )

    return write


def start_update_stream(aggregated: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into the batch-keyed result log."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_write_batch(paths.output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(aggregated.sparkSession):
        return writer.start()


def _newest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    newest = log.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*key, "batch_id"], "left_semi")


def _compacted(spark: SparkSession, output: str) -> TableStore:
    return TableStore(spark, f"{output}_compacted")


def compact_result(spark: SparkSession, output: str, key: list[str]) -> int | None:
    """Publish the newest row per key as a table version; later reads start from it.

    Returns the last batch id folded in (None before any batch).  The log is
    kept; reads after compaction only scan batches newer than that id, which
    the ``batch_id`` partition column prunes.
    """
    current = _current_log(spark, output, key)
    if current is None:
        return None
    fixed = checkpointed(current)
    upto = fixed.agg(F.max("batch_id")).first()[0]
    if upto is not None:
        _compacted(spark, output).publish("result", fixed, key=key)
    return upto


def _current_log(spark: SparkSession, output: str, key: list[str]) -> DataFrame | None:
    store = _compacted(spark, output)
    base = store.read("result") if store.exists("result") else None
    if not path_exists(spark, output):  # no batch written yet
        return base
    log = spark.read.parquet(output)
    if base is not None:
        upto = base.agg(F.max("batch_id")).first()[0]
        log = base.unionByName(log.where(F.col("batch_id") > F.lit(upto)))
    return _newest_per_key(log, key)


def latest_result(spark: SparkSession, output: str, key: list[str], schema: str) -> DataFrame:
    """The newest row per key (empty with ``schema`` before any batch)."""
    current = _current_log(spark, output, key)
    if current is None:
        return spark.createDataFrame([], schema)
    return current.drop("batch_id")


# --- the aggregating streams ---------------------------------------------------


def _with_revenue(lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    prods = products.select("product_id", "price")
    joined = lines.join(prods, "product_id", how)
    return joined.withColumn("revenue", (F.col("quantity") * F.col("price")).cast(AMOUNT_TYPE))


def monthly_revenue_stream(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per month of valid revenue lines, revised by late lines."""
    rev = _with_revenue(lines, products, "inner")
    return rev.groupBy(month_label("order_date").alias("month")).agg(
        F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue")
    )


def units_by_product_stream(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_qty"))


def customer_spend_stream(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines and revenue per buyer (lines of unknown products count, add no revenue)."""
    rev = _with_revenue(lines, products, "left")
    return rev.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_orders"), F.sum("revenue").cast(AMOUNT_TYPE).alias("total_spend")
    )


def customer_revenue_stream(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per buyer over revenue lines only (state for the regional rollup)."""
    rev = _with_revenue(lines, products, "inner")
    return rev.groupBy("customer_id").agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))


MONTHLY_SCHEMA = "month string, revenue decimal(38,2)"
UNITS_SCHEMA = "product_id bigint, total_qty bigint"
SPEND_SCHEMA = "customer_id bigint, num_orders bigint, total_spend decimal(38,2)"
CUSTOMER_REVENUE_SCHEMA = "customer_id bigint, revenue decimal(38,2)"


def monthly_sales_result(monthly: DataFrame) -> DataFrame:
    return monthly.select("month", F.round("revenue", 2).cast(AMOUNT_TYPE).alias("monthly_sales")).orderBy("month")


def running_total_result(monthly: DataFrame) -> DataFrame:
    """Running total over the maintained months (one row per month, so one small window)."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.coalesce("revenue", F.lit(0).cast(AMOUNT_TYPE))).over(w).cast(AMOUNT_TYPE)
    return monthly.select("month", "revenue", running.alias("running_total")).orderBy("month")


def region_result(customer_revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Regional revenue from per-buyer state, joined one row to one row with the customer list."""
    regions = customers.dropDuplicates(["customer_id"]).select("customer_id", "region")
    joined = customer_revenue.join(regions, "customer_id", "inner")
    return (
        joined.groupBy("region")
        .agg(F.round(F.sum("revenue"), 2).cast(AMOUNT_TYPE).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("region"))
    )


# --- ingest and upsert ---------------------------------------------------------


def start_ingest_stream(raw_lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Write valid, de-duplicated lines to a clean table and invalid ones to quarantine.

    Copies of an order_id share their validity, so de-duplicating before the
    split also lists each quarantined line once.  Both outputs are written per
    micro-batch into ``batch_id=<n>`` folders, idempotently.
    """
    if paths.quarantine is None:
        raise ValueError("the ingest stream needs a quarantine folder")
    tagged = raw_lines.withColumn("reason", line_failure())
    unique = tagged.dropDuplicates(["order_id"])
    clean = _write_batch(paths.output)
    rejects = _write_batch(paths.quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        fixed = batch.persist()
        try:
            clean(typed_lines(fixed.where(F.col("reason").isNull()).drop("reason")), batch_id)
            rejects(fixed.where(F.col("reason").isNotNull()), batch_id)
        finally:
            fixed.unpersist()

    writer = unique.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(raw_lines.sparkSession):
        return writer.start()


def clean_table(spark: SparkSession, output: str) -> DataFrame:
    """The ingested clean lines (all batches)."""
    return spark.read.parquet(output).drop("batch_id")


def start_upsert_stream(
    raw_incoming: DataFrame, store: TableStore, checkpoint: str, quarantine: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch's valid lines into the stored order_lines, and set the rest aside by batch id.

    The newest ``loaded_at`` per order_id wins, so replays and repeated batches
    change nothing. A micro-batch looks up its lines in the whole table, but writes only
    those that it changes: for a large table, let many files share one (``files_per_trigger``).
    """
    rejects = _write_batch(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = checkpointed(batch.distinct().withColumn("reason", line_failure()))
        rejects(tagged.where(F.col("reason").isNotNull()), batch_id)
        upsert_lines(store, typed_lines(tagged.where(F.col("reason").isNull())), whole_months=False)

    writer = raw_incoming.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
