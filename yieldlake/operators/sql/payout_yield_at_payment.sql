-- Per latest-run fund: 100 x sum of amount over the row's price, for the last twelve months.
WITH l AS (SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)),
a AS (SELECT CAST(substr(max(run_id), 1, 10) AS DATE) AS d FROM fund_snapshots),
p AS (SELECT DISTINCT x.* FROM fund_payouts x JOIN l ON x.snapshot_id = l.snapshot_id)
SELECT p.snapshot_id, l.ticker, count(*) AS payments,
       100 * sum(CAST(p.amount AS DOUBLE) / p.price_then) AS yield_at_payment
FROM p JOIN l ON p.snapshot_id = l.snapshot_id
WHERE p.paid_on > CAST((SELECT d FROM a) - INTERVAL 12 MONTH AS DATE) AND p.paid_on <= (SELECT d FROM a)
  AND p.price_then <> 0
GROUP BY p.snapshot_id, l.ticker
