-- Moves of each fund between the run before the latest and the latest run.
WITH l AS (SELECT max(run_id) AS r FROM fund_snapshots),
b AS (SELECT max(run_id) AS r FROM fund_snapshots WHERE run_id < (SELECT r FROM l)),
pick AS (
    SELECT run_id, ticker, price, holders, dividend_yield,
           row_number() OVER (PARTITION BY run_id, ticker ORDER BY position) AS k
    FROM fund_snapshots WHERE run_id = (SELECT r FROM l) OR run_id = (SELECT r FROM b)
)
SELECT a.ticker, p.price AS price_before, a.price AS price_after,
       CASE WHEN p.price = 0 THEN NULL ELSE a.price / p.price - 1 END AS price_change,
       p.holders AS holders_before, a.holders AS holders_after, a.holders - p.holders AS holders_change,
       p.dividend_yield AS dividend_yield_before, a.dividend_yield AS dividend_yield_after
FROM pick a JOIN pick p ON a.ticker = p.ticker
WHERE a.k = 1 AND p.k = 1 AND a.run_id = (SELECT r FROM l) AND p.run_id = (SELECT r FROM b)
