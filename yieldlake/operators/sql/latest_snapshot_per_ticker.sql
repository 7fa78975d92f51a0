-- Each ticker's snapshot in the latest run listing it, least position first.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY run_id DESC, position) AS k,
           count(DISTINCT run_id) OVER (PARTITION BY ticker) AS runs_seen
    FROM fund_snapshots
)
SELECT ticker, snapshot_id, run_id, price, dividend_yield, net_assets, holders, runs_seen FROM r WHERE k = 1
