"""Runnable jobs: each reads the stored tables under ``root`` and returns one DataFrame.

Every function takes ``(spark, root)`` plus optional parameters, where ``root`` is the
folder holding ``<table>.parquet`` for ``captures``, ``fund_snapshots``,
``fund_payouts``, ``fund_errors`` and ``watchlist``.  The work itself lives in
``yieldlake.operators`` and ``yieldlake.plans``; these functions only wire tables to
operators so that a scheduler, a notebook or a test can call any job by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlake.operators import approx as A
from yieldlake.operators import errors as E
from yieldlake.operators import extract as X
from yieldlake.operators import history as H
from yieldlake.operators import metrics as M
from yieldlake.operators import models as ML
from yieldlake.operators import normalize as N
from yieldlake.operators import portfolio as PF
from yieldlake.operators import prices as PR
from yieldlake.operators import quarantine as Q
from yieldlake.operators import renames as RN
from yieldlake.operators import repair as RP
from yieldlake.operators import returns as RT
from yieldlake.operators import steps as PS
from yieldlake.operators import summaries as S
from yieldlake.operators import versions as VS
from yieldlake.plans import ingest as I
from yieldlake.plans import report as R
from yieldlake.plans import validate as V
from yieldlake.sources import store as ST
from yieldlake.sources import tables as T
from yieldlake.streaming import alarms as SA
from yieldlake.streaming import ingest as SI
from yieldlake.streaming import monitor as SM
from yieldlake.streaming import sources as SS


# Metrics ---------------------------------------------------------------------------


def price_to_book(spark: SparkSession, root: str) -> DataFrame:
    return M.price_to_book(T.snapshots(spark, root)).select("snapshot_id", "price_to_book")


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_run(T.snapshots(spark, root))


def snapshot_payout_join(spark: SparkSession, root: str) -> DataFrame:
    return M.snapshot_payout_join(T.snapshots(spark, root), T.payouts(spark, root))


def trailing_yield(spark: SparkSession, root: str, as_of=None, months: int = M.TRAILING_MONTHS) -> DataFrame:
    return M.trailing_yield(T.snapshots(spark, root), T.payouts(spark, root), as_of, months)


def year_yield(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return M.year_yield(T.snapshots(spark, root), T.payouts(spark, root), as_of)


def payout_swing(spark: SparkSession, root: str) -> DataFrame:
    return M.payout_swing(T.payouts(spark, root))


def latest_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return M.latest_metrics(T.snapshots(spark, root), T.payouts(spark, root), as_of)


def metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    return M.metrics_by_run(T.snapshots(spark, root), T.payouts(spark, root))


def _written_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of every run, written once for jobs that read them several times."""
    return ST.materialize(metrics_by_run(spark, root), "metrics")


# Report tables ---------------------------------------------------------------------


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.error_summary(T.errors(spark, root), T.snapshots(spark, root))


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.type_counts(T.snapshots(spark, root))


def overall_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return S.overall_summary(latest_metrics(spark, root, as_of))


def sector_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return S.sector_summary(latest_metrics(spark, root, as_of))


def sector_focus_split(spark: SparkSession, root: str, as_of=None, focus=S.FOCUS_SECTORS) -> DataFrame:
    return S.sector_focus_split(sector_summary(spark, root, as_of), focus)


def screen(spark: SparkSession, root: str, as_of=None, min_yield=S.MIN_YIELD, max_swing=S.MAX_SWING,
           excluded=S.EXCLUDED_SECTORS) -> DataFrame:
    return S.screen(latest_metrics(spark, root, as_of), min_yield, max_swing, excluded)


def screen_focus_split(spark: SparkSession, root: str, as_of=None, focus=S.FOCUS_SECTORS) -> DataFrame:
    return S.screen_focus_split(screen(spark, root, as_of), focus)


def watchlist_funds(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return S.watchlist_funds(latest_metrics(spark, root, as_of), T.watchlist(spark, root))


def sector_yield_rank(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return S.sector_yield_rank(latest_metrics(spark, root, as_of))


def top_yield_per_sector(spark: SparkSession, root: str, as_of=None, k: int = S.TOP_K) -> DataFrame:
    return S.top_yield_per_sector(latest_metrics(spark, root, as_of), k)


def sector_net_assets(spark: SparkSession, root: str) -> DataFrame:
    return S.sector_net_assets(T.snapshots(spark, root))


def registration_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return S.registration_cohorts(T.snapshots(spark, root))


def sector_yield_history(spark: SparkSession, root: str) -> DataFrame:
    return S.sector_yield_history(metrics_by_run(spark, root))


def report_sections(spark: SparkSession, root: str, as_of=None, focus=S.FOCUS_SECTORS,
                    target: str | None = None) -> DataFrame:
    """The sectioned fund report; written one folder per section when ``target`` is given."""
    s, p, e = T.history(spark, root)
    report = R.report_sections(s, p, e, T.watchlist(spark, root), as_of, focus)
    if target is None:
        return report
    R.write_report(report, target)
    return spark.read.parquet(target)


# Extraction and normalisation of captured pages -------------------------------------


def _details(spark: SparkSession, root: str) -> DataFrame:
    return X.parsed_details(T.captures(spark, root))


def listing_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.listing_extract(T.captures(spark, root))


def listing_detail_join(spark: SparkSession, root: str) -> DataFrame:
    c = T.captures(spark, root)
    return X.listing_detail_join(X.listing_extract(c), X.detail_availability(c))


def attributes_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.attributes_extract(_details(spark, root))


def profile_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.profile_extract(_details(spark, root))


def payout_rows_extract(spark: SparkSession, root: str) -> DataFrame:
    return X.payout_rows_extract(_details(spark, root))


def attribute_pivot(spark: SparkSession, root: str) -> DataFrame:
    return N.attribute_pivot(attributes_extract(spark, root))


def normalize_counts(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_counts(attribute_pivot(spark, root))


def normalize_amounts(spark: SparkSession, root: str) -> DataFrame:
    details = _details(spark, root)
    pivot = N.attribute_pivot(X.attributes_extract(details))
    return N.normalize_amounts(pivot, X.profile_extract(details))


def split_category(spark: SparkSession, root: str) -> DataFrame:
    return N.split_category(attribute_pivot(spark, root))


def normalize_registration(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_registration(attribute_pivot(spark, root))


def normalize_payout_dates(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_payout_dates(payout_rows_extract(spark, root))


def checked_entries(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries of every captured run with their checked page (see quarantine)."""
    c = T.captures(spark, root)
    return Q.checked_entries(X.listing_extract(c), Q.checked_pages(X.parsed_details(c)))


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    return Q.quarantine_split(checked_entries(spark, root))


def snapshot_project(spark: SparkSession, root: str) -> DataFrame:
    return Q.snapshot_project(checked_entries(spark, root))


def payout_explode(spark: SparkSession, root: str) -> DataFrame:
    return Q.payout_explode(checked_entries(spark, root))


# Ingest and the store ----------------------------------------------------------------
#
# These jobs write.  Their store is a new folder under the session's checkpoint folder
# (spark.checkpoint.dir), seeded from the tables under ``root`` where the job needs
# the stored history; pass ``store`` to work on an existing store instead.


def _store_with_history(spark: SparkSession, root: str, store: str | None, *names: str) -> str:
    """``store``, or a new one holding the stored tables of these ``names`` (all if none is given)."""
    if store is not None:
        return store
    store = ST.new_store(spark)
    ST.import_history(spark, root, store, names or (ST.SNAPSHOTS, ST.PAYOUTS, ST.ERRORS))
    return store


def ingest_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ingest every captured run; one outcome row per listing entry."""
    store = store or I.empty_store(spark)
    return I.ingest_into(spark, T.captures(spark, root), store).outcomes


def snapshot_append(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = _store_with_history(spark, root, store, ST.SNAPSHOTS)
    I.ingest_into(spark, T.captures(spark, root), store)
    return ST.read_store(spark, store)[0]


def payout_append(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = _store_with_history(spark, root, store, ST.SNAPSHOTS, ST.PAYOUTS)
    I.ingest_into(spark, T.captures(spark, root), store)
    return ST.read_store(spark, store)[1]


def error_append(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = _store_with_history(spark, root, store, ST.ERRORS)
    I.ingest_into(spark, T.captures(spark, root), store)
    return ST.read_store(spark, store)[2]


def history_upsert_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the captured runs into the store, whole runs replaced; size of every run."""
    store = _store_with_history(spark, root, store)
    I.ingest_into(spark, T.captures(spark, root), store)
    return I.run_sizes(*ST.read_store(spark, store))


def ingest_resume(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Skip captured runs the store fully covers; ingest the others again, whole."""
    store = _store_with_history(spark, root, store, ST.SNAPSHOTS, ST.ERRORS)
    return I.resume_into(spark, T.captures(spark, root), store)


def ingest_and_report(spark: SparkSession, root: str, as_of=None, focus=S.FOCUS_SECTORS,
                      store: str | None = None) -> DataFrame:
    """The full program: ingest the captured runs, then report over the updated history."""
    store = _store_with_history(spark, root, store)
    I.ingest_into(spark, T.captures(spark, root), store)
    s, p, e = ST.read_store(spark, store)
    return R.report_sections(s, p, e, T.watchlist(spark, root), as_of, focus)


# History across runs --------------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write ``df`` as a table (new folder under the checkpoint folder unless given); read back."""
    path = target or f"{ST.new_store(spark)}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def payout_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Collapse repeated payout tables into one event per fund and date; written as a table."""
    s, p = T.snapshots(spark, root), T.payouts(spark, root)
    return _written(spark, H.payout_events(s, p), "payout_events", target)


def payout_revisions(spark: SparkSession, root: str) -> DataFrame:
    return H.payout_revisions(T.snapshots(spark, root), T.payouts(spark, root))


def payout_dedup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The compacted payout table, written complete to a new folder before it is returned."""
    return _written(spark, H.payout_dedup(T.payouts(spark, root)), "fund_payouts", target)


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    return H.listing_changes(T.snapshots(spark, root), T.errors(spark, root))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    return H.run_health(*T.history(spark, root))


def recurring_errors(spark: SparkSession, root: str) -> DataFrame:
    return H.recurring_errors(T.snapshots(spark, root), T.errors(spark, root))


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    return H.duplicate_listings(T.snapshots(spark, root), T.errors(spark, root))


def holder_growth(spark: SparkSession, root: str) -> DataFrame:
    return H.holder_growth(T.snapshots(spark, root))


def latest_snapshot_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_snapshot_per_ticker(T.snapshots(spark, root))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return H.snapshot_changes(T.snapshots(spark, root))


def fund_type_changes(spark: SparkSession, root: str) -> DataFrame:
    return H.fund_type_changes(T.snapshots(spark, root))


def fee_changes(spark: SparkSession, root: str) -> DataFrame:
    return H.fee_changes(T.fees(spark, root), T.snapshots(spark, root))


def sector_price_index(spark: SparkSession, root: str) -> DataFrame:
    return H.sector_price_index(T.snapshots(spark, root))


def screen_history(spark: SparkSession, root: str) -> DataFrame:
    return H.screen_history(metrics_by_run(spark, root))


def screen_turnover(spark: SparkSession, root: str) -> DataFrame:
    return H.screen_turnover(_written_metrics(spark, root))


def fund_total_return(spark: SparkSession, root: str) -> DataFrame:
    return RT.fund_total_return(T.snapshots(spark, root), T.payouts(spark, root))


def screen_backtest(spark: SparkSession, root: str) -> DataFrame:
    return RT.screen_backtest(T.snapshots(spark, root), T.payouts(spark, root), metrics_by_run(spark, root))


def screen_reasons(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return RT.screen_reasons(T.snapshots(spark, root), T.payouts(spark, root), as_of)


def payout_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose shown share price can be compared with the fund's last stored price."""
    return PR.payout_price_check(T.snapshots(spark, root), T.payouts(spark, root))


def renamed_funds(spark: SparkSession, root: str) -> DataFrame:
    return RN.renamed_funds(T.snapshots(spark, root), T.errors(spark, root))


def fund_versions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The master table of fund data, written to a new folder before it is returned."""
    return _written(spark, VS.fund_versions(T.snapshots(spark, root)), "fund_versions", target)


def history_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the repaired snapshots, the kept payouts and those set aside under ``target``; one row per snapshot.

    The stored tables stay as they are.
    """
    s, p = T.snapshots(spark, root), T.payouts(spark, root)
    target = target or ST.new_store(spark)
    tables = ST.materialize(RP.payout_tables(s, p), "payout-tables")
    # Alone they are usually few enough to go to every task, which saves shuffling all payouts.
    left_out = ST.materialize(RP.left_out(tables), "tables-left-out")
    _written(spark, RP.kept_payouts(p, left_out), "", f"{target}/fund_payouts.parquet")
    _written(spark, RP.set_aside(p, left_out), "", f"{target}/payout_quarantine.parquet")
    repaired = _written(spark, RP.filled_snapshots(s), "", f"{target}/fund_snapshots.parquet")
    return RP.repair_summary(repaired, tables)


def _own_payments(s: DataFrame, p: DataFrame) -> DataFrame:
    """Payment events without those of foreign payout tables."""
    return H.payout_events(s, RP.kept_payouts(p, RP.payout_tables(s, p)))


def payout_steps(spark: SparkSession, root: str) -> DataFrame:
    return PS.payout_steps(_own_payments(T.snapshots(spark, root), T.payouts(spark, root)))


def watchlist_value(spark: SparkSession, root: str) -> DataFrame:
    """What each watchlist is worth at every run; only payouts of followed funds are gone through."""
    s, watchlist = T.snapshots(spark, root), T.watchlist(spark, root)
    funds = PF.followed(s, watchlist)
    shown = T.payouts(spark, root).join(funds.select("snapshot_id"), "snapshot_id", "left_semi")
    return PF.watchlist_value(watchlist, s, _own_payments(funds, shown))


def payout_calendar(spark: SparkSession, root: str) -> DataFrame:
    return H.payout_calendar(T.snapshots(spark, root), T.payouts(spark, root))


def payout_streaks(spark: SparkSession, root: str) -> DataFrame:
    return H.payout_streaks(T.snapshots(spark, root), T.payouts(spark, root))


def payout_cuts(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return H.payout_cuts(T.snapshots(spark, root), T.payouts(spark, root), threshold)


def payout_yield_at_payment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return H.payout_yield_at_payment(T.snapshots(spark, root), T.payouts(spark, root), as_of)


def last_payout_check(spark: SparkSession, root: str) -> DataFrame:
    return H.last_payout_check(T.snapshots(spark, root), T.payouts(spark, root))


def error_codes(spark: SparkSession, root: str) -> DataFrame:
    return E.error_codes(T.errors(spark, root))


def error_code_summary(spark: SparkSession, root: str) -> DataFrame:
    return E.error_code_summary(T.errors(spark, root))


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.history_scan(*T.history(spark, root))


def history_validate(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Rule violations per table; offending payout rows are written to a quarantine table."""
    s, p, e = T.history(spark, root)
    _written(spark, V.offending_payouts(p, s), "payout_quarantine", quarantine)
    return V.history_validate(s, p, e)


def approx_funds_by_run(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_funds_by_run(T.snapshots(spark, root), T.errors(spark, root))


def approx_sector_book_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_sector_book_quantiles(T.snapshots(spark, root))


def approx_frequent_paydays(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_frequent_paydays(T.payouts(spark, root))


# Streaming ---------------------------------------------------------------------------
#
# Each job runs its stream over every file present (trigger availableNow) and returns
# the resulting table.  Checkpoints, landing files and results go to a new folder
# under the session's checkpoint folder unless ``work`` names one; calling again with
# the same ``work`` resumes from the checkpoint.

AVAILABLE_NOW = {"availableNow": True}


def capture_stream_monitor(spark: SparkSession, root: str, work: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    work = work or ST.new_store(spark)
    stream = SS.read_stream(spark, root, "captures", files_per_trigger)
    q = SM.start_capture_monitor(stream, f"{work}/capture_counts.parquet", f"{work}/_checkpoint", AVAILABLE_NOW)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/capture_counts.parquet")


def stream_error_summary(spark: SparkSession, root: str, work: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    work = work or ST.new_store(spark)
    stream = SS.read_stream(spark, root, "fund_errors", files_per_trigger)
    q = SM.start_error_summary(stream, f"{work}/error_summary.parquet", f"{work}/_checkpoint", AVAILABLE_NOW)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/error_summary.parquet")


def fund_alarms(spark: SparkSession, root: str, limit: int = SA.LIMIT, work: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Alarms for funds that failed ``limit`` runs in a row or more, from both tables as streams."""
    work = work or ST.new_store(spark)
    snapshots, errors = (SS.read_stream(spark, root, t, files_per_trigger) for t in (ST.SNAPSHOTS, ST.ERRORS))
    q = SA.start(SA.readings(snapshots, errors), f"{work}/alarms", f"{work}/_checkpoint", AVAILABLE_NOW, limit)
    q.awaitTermination()
    return SA.current(spark, f"{work}/alarms")


def stream_ingest(spark: SparkSession, root: str, work: str | None = None,
                  files_per_trigger: int | None = None, trigger: dict | None = None,
                  finish: bool = True) -> DataFrame:
    """Ingest captures as a stream into a store under ``work``; one outcome per entry.

    With ``finish`` (the default) the stream is taken as complete once it has consumed
    every file present, and runs still missing pages are ingested with those pages
    reported missing.  Pass ``finish=False`` for a stop after which more will arrive.
    """
    if work is None:
        work = ST.new_store(spark)
    store, landing = f"{work}/store", f"{work}/landing"
    if not SS.exists(spark, f"{store}/fund_snapshots.parquet"):
        I.empty_store_at(spark, store)
    stream = SS.read_stream(spark, root, "captures", files_per_trigger)
    q = SI.start(spark, stream, landing, store, f"{work}/_checkpoint", trigger or AVAILABLE_NOW)
    q.awaitTermination()
    if finish:
        SI.flush(spark, landing, store)
    return SI.outcomes(spark, store)


# Models --------------------------------------------------------------------------------


def fund_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    s = T.snapshots(spark, root)
    return ML.fund_clusters(M.latest_metrics(s, T.payouts(spark, root)), s, k)


def fund_cluster_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return ML.fund_cluster_profiles(fund_clusters(spark, root, k))


def fund_cluster_moves(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    s = T.snapshots(spark, root)
    return ML.fund_cluster_moves(_written_metrics(spark, root), s, k)


def payout_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ML.payout_forecast(T.snapshots(spark, root), T.payouts(spark, root))


def payout_forecast_accuracy(spark: SparkSession, root: str, holdout_months: int = 6, as_of=None) -> DataFrame:
    return ML.payout_forecast_accuracy(T.snapshots(spark, root), T.payouts(spark, root), holdout_months, as_of)


def screen_pass_model(spark: SparkSession, root: str) -> DataFrame:
    s = T.snapshots(spark, root)
    return ML.screen_pass_model(_written_metrics(spark, root), M.latest_run(s))
