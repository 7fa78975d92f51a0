-- Tickers entering or leaving the listing from one run to the next.
WITH present AS (
    SELECT DISTINCT run_id, ticker FROM (
        SELECT run_id, ticker FROM fund_snapshots UNION ALL SELECT run_id, ticker FROM fund_errors
    ) WHERE run_id IS NOT NULL
),
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run FROM (SELECT DISTINCT run_id FROM present)
)
SELECT r.run_id, p.ticker, 'listed' AS change
FROM runs r JOIN present p ON p.run_id = r.run_id
WHERE r.prev_run IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present q WHERE q.run_id = r.prev_run AND q.ticker = p.ticker)
UNION ALL
SELECT r.run_id, p.ticker, 'delisted' AS change
FROM runs r JOIN present p ON p.run_id = r.prev_run
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.run_id = r.run_id AND q.ticker = p.ticker)
