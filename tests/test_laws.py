"""Laws the jobs promise: numbering, stream equals batch, idempotent merges, error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from yieldlake import jobs
from yieldlake.functions.ranking import row_numbers
from yieldlake.sources import tables as T

SMALL = "sf0.001"


import pytest


@pytest.mark.parametrize("coalesce", ["false", "true"])
def test_row_numbers_match_brute_force_with_a_hot_group(spark, coalesce):
    # With coalescing off, the rows spread over every range partition and the numbers
    # depend on the per-partition offsets; with it on, adaptive execution merges them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    # A third of the rows share one group, some sort keys tie on the first column.
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", (i * 37) % 11, i) for i in range(600)]
    df = spark.createDataFrame(rows, "grp string, v int, id int")
    got = {r.id: r.n for r in row_numbers(df, ["v", "id"], "n", partition_by=["grp"]).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expect.update({r[2]: k + 1 for k, r in enumerate(members)})
    assert got == expect
    whole = {r.id: r.n for r in row_numbers(df, [F.desc("v"), "id"], "n").collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert whole == {r[2]: k + 1 for k, r in enumerate(order)}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _split_captures(spark, scratch):
    """A copy of the small tables with captures as several files, in shuffled order."""
    src = sf_dir(SMALL)
    root = os.path.join(scratch, "tables")
    caps = T.captures(spark, src)
    caps.orderBy(F.xxhash64("url", "kind")).repartition(5).write.parquet(T.table_path(root, "captures"))
    for name in ["fund_snapshots", "fund_payouts", "fund_errors", "watchlist"]:
        T.read_table(spark, src, name).write.parquet(T.table_path(root, name))
    return root


def _key(rows):
    return sorted(tuple(r) for r in rows)


def test_stream_ingest_equals_batch_and_survives_restart(spark, scratch):
    root = _split_captures(spark, scratch)
    batch = _key(jobs.ingest_run(spark, root).collect())
    # Pages land in two waves, split across runs so some runs are incomplete after the
    # first; the stream stops in between and resumes from its checkpoint.
    live = os.path.join(scratch, "live")
    for name in ["fund_snapshots", "fund_payouts", "fund_errors", "watchlist"]:
        T.read_table(spark, root, name).write.parquet(T.table_path(live, name))
    caps = T.captures(spark, root)
    wave = F.abs(F.xxhash64("url")) % 3 == 0
    caps.where(~wave).write.parquet(T.table_path(live, "captures"))
    work = os.path.join(scratch, "stream")
    jobs.stream_ingest(spark, live, work=work, files_per_trigger=1, finish=False)
    caps.where(wave).write.mode("append").parquet(T.table_path(live, "captures"))
    streamed = _key(jobs.stream_ingest(spark, live, work=work, files_per_trigger=1).collect())
    assert streamed == batch
    again = _key(jobs.stream_ingest(spark, live, work=work, files_per_trigger=1).collect())
    assert again == batch


def test_stream_monitors_match_batch_counts(spark, scratch):
    root = _split_captures(spark, scratch)
    work = os.path.join(scratch, "monitor")
    jobs.capture_stream_monitor(spark, root, work=work, files_per_trigger=2)
    # A restart over the same checkpoint must not count anything twice.
    got = _key(jobs.capture_stream_monitor(spark, root, work=work, files_per_trigger=2).collect())
    c = T.captures(spark, root).dropDuplicates(["run_id", "url"])
    exp = c.groupBy("run_id").agg(
        F.sum((F.col("kind") == "listing").cast("long")),
        F.sum((F.col("kind") == "detail").cast("long")),
        F.sum(((F.col("kind") == "detail") & F.col("html").isNull()).cast("long")),
        F.coalesce(F.sum(F.octet_length("html")), F.lit(0)).cast("long"),
    )
    assert got == _key(exp.collect())
    errs = _key(jobs.stream_error_summary(spark, sf_dir(SMALL)).collect())
    e = T.errors(spark, sf_dir(SMALL))
    exp_e = e.groupBy("run_id", "message").agg(F.count(F.lit(1)), F.countDistinct("ticker"))
    assert errs == _key(exp_e.collect())


def test_upsert_is_idempotent_and_resume_skips_finished_runs(spark):
    root = sf_dir(SMALL)
    from yieldlake.sources import store as ST

    store = ST.new_store(spark)
    ST.import_history(spark, root, store)
    stored_runs = {r.run_id: tuple(r) for r in jobs.history_upsert_run(spark, root, store=store).collect()}
    once = _key(jobs.history_upsert_run(spark, root, store=store).collect())
    assert once == sorted(stored_runs.values())
    history = {r.run_id for r in T.snapshots(spark, root).select("run_id").distinct().collect()}
    assert history <= set(stored_runs)
    first = {r.run_id: r for r in jobs.ingest_resume(spark, root, store=store).collect()}
    assert all(r.action == "skipped" for r in first.values())


def test_approximate_queries_stay_within_their_bounds(spark):
    root = sf_dir("sf0.01")
    s, e, p = T.snapshots(spark, root), T.errors(spark, root), T.payouts(spark, root)
    exact = {
        r.run_id: r.n
        for r in s.select("run_id", "ticker").unionByName(e.select("run_id", "ticker"))
        .groupBy("run_id").agg(F.countDistinct("ticker").alias("n")).collect()
    }
    approx = {r.run_id: r.approx_funds for r in jobs.approx_funds_by_run(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    for r in jobs.approx_sector_book_quantiles(spark, root).collect():
        values = sorted(
            x.price_to_book
            for x in s.where((F.col("fund_type") == r.fund_type) & (F.col("sector") == r.sector)
                             & F.col("price_to_book").isNotNull()).collect()
        )
        assert len(values) == r.n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * r.n) for k in ranks) <= max(0.01 * r.n, 1)
    total = p.count()
    counts = {r.paid_on: r.n for r in p.groupBy("paid_on").agg(F.count(F.lit(1)).alias("n")).collect()}
    freq = {r.paid_on: r.approx_rows for r in jobs.approx_frequent_paydays(spark, root).collect()}
    assert {d for d, n in counts.items() if n >= 0.002 * total} <= set(freq)
    assert all(counts[d] >= 0.001 * total and counts[d] - 0.001 * total <= freq[d] <= counts[d] for d in freq)


def test_appended_tables_keep_every_stored_row_and_add_the_new_ones(spark):
    root = sf_dir(SMALL)
    outcomes = jobs.ingest_run(spark, root).collect()
    added = {
        "fund_snapshots": sum(r.outcome == "snapshot" for r in outcomes),
        "fund_errors": sum(r.outcome == "error" for r in outcomes),
        "fund_payouts": sum(r.payouts or 0 for r in outcomes),
    }
    appends = {"fund_snapshots": jobs.snapshot_append, "fund_errors": jobs.error_append, "fund_payouts": jobs.payout_append}
    for table, append in appends.items():
        result = append(spark, root)
        stored = spark.read.parquet(f"{root}/{table}.parquet").select(result.columns)
        assert stored.exceptAll(result).isEmpty()
        assert result.count() == stored.count() + added[table]
        if table != "fund_payouts":
            key = table.removeprefix("fund_").removesuffix("s") + "_id"
            assert result.select(key).distinct().count() == result.count()
