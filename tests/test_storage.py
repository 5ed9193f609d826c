"""Writes that must be idempotent, resumable and restartable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pulsekit.operators.ingest import ingest_point_txns, landed_rows, merge_new_point_txns, split_clean
from pulsekit.operators.lifecycle import lifecycle_history, spans_by_date
from pulsekit.plans.backfill import backfill_lifecycle, refresh_late_rows
from pulsekit.sources.partitioned import committed_dates, store_watermark
from pulsekit.streaming import transactions as st
from tests.conftest import make_tx, ts


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


ROWS = [(i, f"c{i % 7}", f"2025-0{8 + (i % 2)}-{1 + (i * 3) % 28:02d} {i % 24:02d}:15:00", (i * 37) % 200 - 50)
        for i in range(1, 120)]


def test_backfill_rerun_and_resume(spark):
    tx = make_tx(spark, ROWS)
    full, partial = f"{_scratch()}/h", f"{_scratch()}/h"
    backfill_lifecycle(spark, tx, "2025-08-10", "2025-09-20", full)
    backfill_lifecycle(spark, tx, "2025-08-10", "2025-09-20", full)        # a rerun changes nothing
    expect = lifecycle_history(tx, "2025-08-10", "2025-09-20")
    assert _same(spark.read.parquet(full).select(expect.columns), expect)
    backfill_lifecycle(spark, tx, "2025-08-10", "2025-08-25", partial)     # stopped half way
    written = backfill_lifecycle(spark, tx, "2025-08-10", "2025-09-20", partial, resume=True, chunk_days=10)
    assert written[0] == dt.date(2025, 8, 25) and len(written) == 26
    assert _same(spark.read.parquet(partial), spark.read.parquet(full))
    assert len(committed_dates(spark, partial)) == 42


def test_history_is_moved_as_spans_and_laid_out_by_date(spark):
    first, last = dt.date(2025, 1, 1), dt.date(2025, 3, 31)
    spans = spark.createDataFrame([(f"c{i}", first + dt.timedelta(days=i % 50), last) for i in range(200)],
                                  "customer_id string, span_start date, span_end date")
    moved = spans_by_date(spans, first, last, customers=200_000).withColumn("task", F.spark_partition_id())
    expand = F.explode(F.sequence("span_start", "span_end")).alias("day")
    assert _same(moved.select("customer_id", expand), spans.select("customer_id", expand))
    dates = moved.select("task", expand).distinct()
    assert dates.groupBy("day").count().where("count > 1").count() == 0
    assert dates.groupBy("task").count().agg(F.max("count")).first()[0] == 10
    assert moved.count() < 200 * 10  # not one row per customer and date


def test_history_files_are_small(spark):
    path = f"{_scratch()}/h"
    backfill_lifecycle(spark, make_tx(spark, ROWS), "2025-08-10", "2025-08-20", path)
    files = spark.read.parquet(path).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_history_of_clean_rows_does_not_shuffle_transactions(spark):
    tx = make_tx(spark, ROWS)
    clean = lifecycle_history(tx, "2025-08-10", "2025-09-20", count_once=False)
    assert "txn_id" not in clean._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    assert _same(clean, lifecycle_history(tx, "2025-08-10", "2025-09-20"))


def test_rerun_clears_dates_that_became_empty(spark):
    path = f"{_scratch()}/h"
    early = make_tx(spark, [(1, "a", "2025-09-01 10:00:00", 5), (2, "b", "2025-09-12 10:00:00", 5)])
    later = make_tx(spark, [(2, "b", "2025-09-12 10:00:00", 5)])
    backfill_lifecycle(spark, early, "2025-09-05", "2025-09-15", path)
    backfill_lifecycle(spark, later, "2025-09-05", "2025-09-15", path)
    dates = sorted(r["ref_date"] for r in spark.read.parquet(path).select("ref_date").distinct().collect())
    assert dates == [dt.date(2025, 9, 12), dt.date(2025, 9, 13), dt.date(2025, 9, 14)]


def test_late_row_refresh_equals_full_rebuild(spark):
    rows = [(t, c, a, p) for t, c, a, p in ROWS]
    full = make_tx(spark, rows)
    mark = ts("2025-09-25 00:00:00")
    # Arrival time is an hour after creation; move two rows to arrive late.
    late_ids = {5, 40}
    data = [(t, c, ts(a), p, "store", ts("2025-09-26 00:00:00") if t in late_ids else ts(a) + dt.timedelta(hours=1))
            for t, c, a, p in rows]
    tx = spark.createDataFrame(data, full.schema)
    path, wm = f"{_scratch()}/h", f"{_scratch()}/w"
    backfill_lifecycle(spark, tx.where(F.col("ingested_at") < F.lit(mark)), "2025-08-05", "2025-09-20", path)
    store_watermark(spark, wm, mark)
    before = spark.read.parquet(f"{path}/_ledger").where("complete").groupBy("ref_date").count().collect()
    out = refresh_late_rows(spark, tx, path, wm, "2025-09-20")
    first = min(r["ref_date"] for r in out.collect())
    assert first == min(dt.date.fromisoformat(a[:10]) for t, _, a, _ in rows if t in late_ids)
    # Only the affected dates were written again: the ledger gained entries for them alone.
    after = {r["ref_date"]: r["count"] for r in spark.read.parquet(f"{path}/_ledger").where("complete").groupBy("ref_date").count().collect()}
    for r in before:
        assert after[r["ref_date"]] == r["count"] + (1 if r["ref_date"] >= first else 0)
    expect = lifecycle_history(tx, "2025-08-05", "2025-09-20")
    assert _same(spark.read.parquet(path).select(expect.columns), expect)


def test_merge_is_idempotent_and_matches_full_ingest(spark):
    raw = make_tx(spark, ROWS + [ROWS[1], ROWS[2], (500, None, "2025-09-01 00:00:00", 1)])
    clean, quarantine, wm = f"{_scratch()}/c", f"{_scratch()}/q", f"{_scratch()}/w"
    mark = ts("2025-08-20 00:00:00")
    early, report = raw.where(F.col("ingested_at") < F.lit(mark)), f"{_scratch()}/r"
    found = ingest_point_txns(spark, early, clean, quarantine, report)
    assert found.collapsed_repeats == spark.read.parquet(report).first().collapsed_repeats == 1
    store_watermark(spark, wm, mark)
    first = merge_new_point_txns(spark, raw, clean, quarantine, wm)
    second = merge_new_point_txns(spark, raw, clean, quarantine, wm)
    assert first.inserted > 0 and second.inserted == 0 and second.quarantined == 0
    expect, _ = split_clean(raw)
    assert _same(landed_rows(spark, clean), expect)
    assert spark.read.parquet(quarantine).count() == 1


def test_stream_restart_neither_loses_nor_repeats(spark):
    landing, clean, quarantine, ckpt = _scratch(), _scratch() + "/c", _scratch() + "/q", _scratch() + "/k"
    raw = make_tx(spark, ROWS)
    first_half = raw.where("txn_id < 60")
    second_half = raw.where("txn_id >= 50")                       # overlaps: ids 50-59 arrive twice
    first_half.write.parquet(f"{landing}/part1")
    st.ingest_stream(st.point_stream(spark, f"{landing}/*"), clean, quarantine, ckpt).awaitTermination()
    second_half.write.parquet(f"{landing}/part2")
    st.ingest_stream(st.point_stream(spark, f"{landing}/*"), clean, quarantine, ckpt).awaitTermination()
    expect, _ = split_clean(raw)
    assert _same(spark.read.parquet(clean).select(*expect.columns), expect)


def test_date_spine_and_snapshot_writes(spark):
    from pulsekit.functions.time import date_spine
    from pulsekit.schemas import HISTORY
    from pulsekit.sources.partitioned import write_snapshots
    spine = [tuple(r) for r in date_spine(spark, "2025-01-30", "2025-02-02").collect()]
    assert spine[0] == (dt.date(2025, 1, 30), dt.date(2025, 1, 29)) and len(spine) == 4
    assert date_spine(spark, "2025-02-02", "2025-01-30").count() == 0
    path = f"{_scratch()}/h"
    tx = make_tx(spark, ROWS)
    write_snapshots(spark, lifecycle_history(tx, "2025-09-01", "2025-09-03"), path, HISTORY)
    write_snapshots(spark, lifecycle_history(tx, "2025-09-02", "2025-09-02"), path, HISTORY)
    assert spark.read.parquet(path).select("ref_date").distinct().count() == 3
    empty = lifecycle_history(tx, "2025-09-02", "2025-09-02").limit(0)
    write_snapshots(spark, empty, path, HISTORY, dates=[dt.date(2025, 9, 1)])
    dates = {r["ref_date"] for r in spark.read.parquet(path).select("ref_date").distinct().collect()}
    assert dates == {dt.date(2025, 8, 31), dt.date(2025, 9, 2)}


def test_stream_snapshots_equal_batch_history(spark):
    landing, landed, history, ckpt = _scratch(), _scratch() + "/l", _scratch() + "/h", _scratch() + "/k"
    raw = make_tx(spark, ROWS)
    raw.where("created_at < '2025-08-20'").write.parquet(f"{landing}/part1")
    st.lifecycle_snapshot_stream(st.point_stream(spark, f"{landing}/*"), landed, history, ckpt).awaitTermination()
    first = {r["ref_date"] for r in spark.read.parquet(history).select("ref_date").distinct().collect()}
    raw.where("created_at >= '2025-08-20'").write.parquet(f"{landing}/part2")
    st.lifecycle_snapshot_stream(st.point_stream(spark, f"{landing}/*"), landed, history, ckpt).awaitTermination()
    stored = spark.read.parquet(history).select(*lifecycle_history(raw, "2025-08-02", "2025-08-02").columns)
    last_cutoff = max(ts(a).date() for _, _, a, _ in ROWS)
    expect = lifecycle_history(raw.where(F.col("created_at") < F.lit(ts("2025-08-20 00:00:00"))),
                               "2025-08-02", "2025-08-19")
    early = stored.where(F.col("ref_date") < F.lit(dt.date(2025, 8, 19)))
    assert max(first) == dt.date(2025, 8, 18)
    assert _same(early, expect)
    later = stored.where(F.col("ref_date") >= F.lit(dt.date(2025, 8, 19)))
    assert _same(later, lifecycle_history(raw, "2025-08-20", last_cutoff))


def test_feature_store_has_one_row_per_customer(spark):
    from pulsekit.operators.feature_store import customer_feature_store
    tx_features = spark.createDataFrame([(dt.date(2025, 9, 30), "c1", 1.0), (dt.date(2025, 9, 30), "c2", 2.0)],
                                        "ref_date date, customer_id string, age_days double")
    life = spark.createDataFrame([(dt.date(2025, 9, 30), "c1", "02-FIEL")],
                                 "ref_date date, customer_id string, state string")
    edu = spark.createDataFrame(
        [(dt.date(2025, 9, 30), "c1", 1, 0, 1.0, 0.0, 2.5), (dt.date(2025, 9, 30), "c1", 0, 1, 0.5, 0.25, 0.5)],
        "ref_date date, customer_id string, courses_complete bigint, courses_incomplete bigint, "
        "progress_x double, progress_y double, days_since_activity double")
    rows = {r["customer_id"]: r for r in customer_feature_store(tx_features, life, edu).collect()}
    assert set(rows) == {"c1", "c2"}
    c1 = rows["c1"]
    assert (c1["state"], c1["linked_users"], c1["courses_complete"], c1["courses_incomplete"]) == ("02-FIEL", 2, 1, 1)
    assert (c1["progress_x"], c1["progress_y"], c1["days_since_activity"]) == (1.0, 0.25, 0.5)
    assert rows["c2"]["state"] is None and rows["c2"]["linked_users"] is None


def test_streaming_daily_counts_follow_late_rows(spark):
    from pulsekit.operators.activity import daily_active_users
    landing, changes, ckpt = _scratch(), _scratch() + "/d", _scratch() + "/k"
    raw = make_tx(spark, ROWS)
    raw.where("txn_id % 3 <> 0").write.parquet(f"{landing}/part1")
    st.daily_active_stream(st.point_stream(spark, f"{landing}/*"), changes, ckpt).awaitTermination()
    raw.where("txn_id % 3 = 0").write.parquet(f"{landing}/part2")       # older days arrive late
    st.daily_active_stream(st.point_stream(spark, f"{landing}/*"), changes, ckpt).awaitTermination()
    got = st.daily_active_counts(spark, changes)
    assert _same(got, daily_active_users(raw))


def test_very_late_row_counts_in_every_stream(spark):
    from pulsekit.operators.transactions import customer_day_summary
    rows = [(1, "a", "2025-01-05 10:00:00", 5), (2, "b", "2025-06-05 10:00:00", 7), (3, "a", "2025-06-05 11:00:00", -2)]
    late = [(4, "c", "2025-01-05 12:00:00", 9), (1, "a", "2025-01-05 10:00:00", 5)]  # five months late, and a repeat
    landing, path = _scratch(), _scratch()
    for part in (rows, late):
        make_tx(spark, part).write.mode("append").parquet(f"{landing}/point_txns.parquet")
        feed = lambda: st.point_stream(spark, f"{landing}/point_txns.parquet*")
        st.daily_active_stream(feed(), f"{path}/d", f"{path}/kd").awaitTermination()
        st.customer_day_stream(feed(), f"{path}/c", f"{path}/kc").awaitTermination()
        st.lifecycle_snapshot_stream(feed(), f"{path}/l", f"{path}/h", f"{path}/kh").awaitTermination()
    everything = make_tx(spark, rows + late[:1])
    assert {(str(r.day), r.dau) for r in st.daily_active_counts(spark, f"{path}/d").collect()} == {
        ("2025-01-05", 2), ("2025-06-05", 2)}
    assert _same(st.latest_customer_days(spark, f"{path}/c"), customer_day_summary(everything))
    expect = lifecycle_history(everything, "2025-01-06", "2025-06-05")
    assert _same(st.stored_snapshots(spark, f"{path}/h").select(*expect.columns), expect)


def test_batch_replay_replaces_its_own_rows(spark):
    path, batch = f"{_scratch()}/l", make_tx(spark, ROWS[:20])
    st.land_batch(batch, 3, path)
    st.land_batch(batch, 3, path)
    st.land_batch(batch, 4, path)
    assert _same(st.landed_rows(spark, path), split_clean(batch)[0])


def test_merge_reads_only_the_days_of_its_batch(spark):
    clean, quarantine, wm = f"{_scratch()}/c", f"{_scratch()}/q", f"{_scratch()}/w"
    merge_new_point_txns(spark, make_tx(spark, ROWS), clean, quarantine, wm)
    stored = spark.read.parquet(clean)
    gone = next(f for f in stored.inputFiles() if "day=2025-08-05" in f)
    os.remove(gone.removeprefix("file://"))  # reading this day would now fail
    spark.catalog.refreshByPath(clean)
    assert merge_new_point_txns(spark, make_tx(spark, [(900, "new", "2025-12-01 10:00:00", 1)]), clean, quarantine, wm).inserted == 1


def test_stream_rewrites_unfinished_dates(spark):
    from pulsekit.sources.partitioned import committed_dates, record_dates
    landing, path = _scratch(), _scratch()
    run = lambda: st.lifecycle_snapshot_stream(st.point_stream(spark, f"{landing}/*"), f"{path}/l", f"{path}/h", f"{path}/k").awaitTermination()
    make_tx(spark, [(1, "a", "2025-01-05 10:00:00", 5), (2, "b", "2025-01-09 10:00:00", 7)]).write.parquet(f"{landing}/1")
    run()
    done = committed_dates(spark, f"{path}/h")
    record_dates(spark, f"{path}/h", [dt.date(2025, 1, 7), dt.date(2025, 1, 8)], complete=False)  # as a stopped rewrite leaves them
    make_tx(spark, [(3, "a", "2025-01-09 11:00:00", 5)]).write.parquet(f"{landing}/2")
    run()
    assert committed_dates(spark, f"{path}/h") == done


def test_stopped_rebuild_resumes(spark):
    from pulsekit.sources.partitioned import committed_dates, record_dates
    path, tx = f"{_scratch()}/h", make_tx(spark, ROWS)
    backfill_lifecycle(spark, tx.where("txn_id % 2 = 0"), "2025-08-05", "2025-08-10", path)
    # A rebuild over all rows that stops after two of the six dates.
    record_dates(spark, path, [dt.date(2025, 8, d) for d in range(4, 10)], complete=False)
    backfill_lifecycle(spark, tx, "2025-08-05", "2025-08-06", path)
    assert committed_dates(spark, path) == {dt.date(2025, 8, 4), dt.date(2025, 8, 5)}
    backfill_lifecycle(spark, tx, "2025-08-05", "2025-08-10", path, resume=True)
    expect = lifecycle_history(tx, "2025-08-05", "2025-08-10")
    assert _same(spark.read.parquet(path).select(*expect.columns), expect)


def test_refresh_with_nothing_new_rewrites_nothing_and_keeps_the_start(spark):
    path, wm = f"{_scratch()}/h", f"{_scratch()}/w"
    tx = make_tx(spark, [(1, "a", "2025-01-05 10:00:00", 5), (2, "b", "2025-06-05 10:00:00", 7)])
    first = refresh_late_rows(spark, tx, path, wm, "2025-06-08", start="2025-06-07")
    assert [str(r.ref_date) for r in first.collect()] == ["2025-06-06", "2025-06-07"]
    assert refresh_late_rows(spark, tx, path, wm, "2025-06-08", start="2025-06-07").count() == 0


def test_time_features_do_not_shuffle_every_transaction(spark):
    from pulsekit.operators import txn_features as tf
    tx = make_tx(spark, ROWS + ROWS[:30])
    for feature in (tf.customer_age, tf.active_day_counts, tf.daily_span, tf.engaged_hours, tf.mean_activation_gap):
        out = feature(tx, "2025-09-20")
        assert "hashpartitioning(txn_id" not in out._jdf.queryExecution().executedPlan().toString()
        assert _same(out, feature(make_tx(spark, ROWS), "2025-09-20"))
