-- Funds whose fund type or sector changed between consecutive runs holding them.
WITH first_rows AS (
    SELECT run_id, ticker, fund_type, sector,
           row_number() OVER (PARTITION BY run_id, ticker ORDER BY position) AS k
    FROM fund_snapshots
),
r AS (
    SELECT ticker, run_id,
           lag(run_id) OVER (PARTITION BY ticker ORDER BY run_id) AS prev_run,
           lag(fund_type) OVER (PARTITION BY ticker ORDER BY run_id) AS fund_type_before,
           lag(sector) OVER (PARTITION BY ticker ORDER BY run_id) AS sector_before,
           fund_type AS fund_type_after, sector AS sector_after
    FROM first_rows WHERE k = 1
)
SELECT * FROM r
WHERE prev_run IS NOT NULL
  AND (fund_type_before IS DISTINCT FROM fund_type_after OR sector_before IS DISTINCT FROM sector_after)
