-- Holders at each ticker's first and last stored run.
WITH f AS (SELECT ticker, min(run_id) AS fr, max(run_id) AS lr FROM fund_snapshots GROUP BY ticker),
hf AS (SELECT s.ticker, s.holders, row_number() OVER (PARTITION BY s.ticker ORDER BY s.position) AS k
       FROM fund_snapshots s JOIN f ON s.ticker = f.ticker AND s.run_id = f.fr),
hl AS (SELECT s.ticker, s.holders, row_number() OVER (PARTITION BY s.ticker ORDER BY s.position) AS k
       FROM fund_snapshots s JOIN f ON s.ticker = f.ticker AND s.run_id = f.lr)
SELECT f.ticker, f.fr AS first_run, f.lr AS last_run, hf.holders AS holders_first, hl.holders AS holders_last,
       hl.holders - hf.holders AS growth,
       CASE WHEN hf.holders = 0 THEN NULL ELSE CAST(hl.holders AS DOUBLE) / hf.holders - 1 END AS growth_ratio
FROM f JOIN hf ON f.ticker = hf.ticker AND hf.k = 1 JOIN hl ON f.ticker = hl.ticker AND hl.k = 1
