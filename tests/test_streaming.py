"""Streaming jobs: restart from the checkpoint gives the batch answer, without loss or double counting."""

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.tables import valid_loaded_lines
from tillroll.sources import raw
from tillroll.sources.store import TableStore
from tillroll.streaming import jobs as st


def _land(lines, folder, parts):
    micros = F.unix_micros("loaded_at")
    cuts = lines.select(micros.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (micros > F.lit(int(bounds[i])))
        if bounds[i + 1] is not None:
            cond = cond & (micros <= F.lit(int(bounds[i + 1])))
        out.append((f"{folder}/part_{i:03d}", lines.where(cond)))
    return out


def test_customer_spend_survives_a_restart(spark, sf0001, scratch):
    lines = raw.raw_order_lines(spark, sf0001)
    parts = _land(lines, f"{scratch}/landing", 4)
    paths = st.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result")
    products = raw.scan_products(spark, sf0001)

    def run():
        stream = st.order_line_stream(spark, f"{scratch}/landing/*")
        st.start_update_stream(st.customer_spend_stream(st.valid_unique_lines(stream), products), paths).awaitTermination()

    for folder, part in parts[:2]:
        part.coalesce(1).write.parquet(folder)
    run()  # first run sees half of the files, then stops
    st.compact_result(spark, paths.output, ["customer_id"])  # fold the first batches into a table
    for folder, part in parts[2:]:
        part.coalesce(1).write.parquet(folder)
    run()  # restarted from the checkpoint
    run()  # a rerun with nothing new changes nothing
    got = sorted(map(tuple, st.latest_result(spark, paths.output, ["customer_id"], st.SPEND_SCHEMA).collect()))
    summary = jobs.customer_summary(spark, sf0001)
    expected = sorted((r["customer_id"], r["num_orders"], r["total_spend"]) for r in summary.collect())
    assert got == expected


def test_ingest_drops_repeats_and_quarantines_invalid_lines(spark, sf0001, scratch):
    lines = raw.raw_order_lines(spark, sf0001)
    for folder, part in _land(lines, f"{scratch}/landing", 3):
        part.coalesce(1).write.parquet(folder)
    paths = st.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/clean", f"{scratch}/quarantine")
    st.start_ingest_stream(st.order_line_stream(spark, f"{scratch}/landing/*"), paths).awaitTermination()
    clean = st.clean_table(spark, paths.output)
    assert clean.count() == clean.select("order_id").distinct().count()
    expected = jobs.dedupe_order_lines(spark, sf0001).count() - jobs.quarantine_bad_lines(spark, sf0001).count()
    assert clean.count() == expected


def test_lines_that_land_in_reverse_order_all_count(spark, sf0001, scratch):
    lines = raw.raw_order_lines(spark, sf0001)
    paths = st.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/result", f"{scratch}/quarantine")
    for folder, part in reversed(_land(lines, f"{scratch}/landing", 3)):
        part.coalesce(1).write.parquet(folder)
        st.start_ingest_stream(st.order_line_stream(spark, f"{scratch}/landing/*"), paths).awaitTermination()
    clean = st.clean_table(spark, paths.output)
    assert clean.count() == valid_loaded_lines(lines).count() == clean.select("order_id").distinct().count()


def test_upserts_reach_the_stored_table_and_survive_a_restart(spark, sf0001, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.publish("order_lines", valid_loaded_lines(raw.raw_order_lines(spark, sf0001)))
    incoming = raw.raw_incoming_lines(spark, sf0001)
    unfit = incoming.limit(1).withColumn("quantity", F.lit(None).cast("bigint"))
    for folder, part in _land(incoming.union(unfit), f"{scratch}/landing", 2):
        part.coalesce(1).write.parquet(folder)
        stream = st.order_line_stream(spark, f"{scratch}/landing/*")
        st.start_upsert_stream(stream, store, f"{scratch}/checkpoint", f"{scratch}/quarantine").awaitTermination()
    merged = sorted(map(tuple, store.read("order_lines").collect()))
    assert merged == sorted(map(tuple, jobs.merge_incoming_lines(spark, sf0001).collect()))
    assert not spark.read.parquet(f"{scratch}/quarantine").where("reason = 'null quantity'").isEmpty()


def test_state_is_kept_on_disk_unless_the_session_names_a_store(spark, sf0001, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    raw.raw_order_lines(spark, sf0001).limit(50).coalesce(1).write.parquet(f"{scratch}/landing/part_000")
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key, None)

    def store_used(name):
        paths = st.StreamPaths(f"{scratch}/{name}/checkpoint", f"{scratch}/{name}/result")
        stream = st.order_line_stream(spark, f"{scratch}/landing/*")
        st.start_update_stream(st.units_by_product_stream(st.valid_unique_lines(stream)), paths).awaitTermination()
        return "".join(row.value for row in spark.read.text(f"{paths.checkpoint}/offsets/0").collect())

    assert "RocksDBStateStoreProvider" in store_used("unset")
    assert spark.conf.get(key, None) == before
    spark.conf.set(key, in_memory)
    try:
        assert in_memory in store_used("named")
    finally:
        spark.conf.unset(key)
