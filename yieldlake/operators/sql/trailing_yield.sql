-- Payouts after the ten-month cut-off over the snapshot's price, every run.
WITH a AS (SELECT CAST(substr(max(run_id), 1, 10) AS DATE) AS d FROM fund_snapshots),
p AS (SELECT DISTINCT * FROM fund_payouts WHERE snapshot_id IS NOT NULL)
SELECT s.snapshot_id, CAST(sum(p.amount) AS DOUBLE) / s.price AS trailing_yield
FROM fund_snapshots s JOIN p ON p.snapshot_id = s.snapshot_id
WHERE s.price IS NOT NULL AND s.price <> 0
  AND p.paid_on > CAST((SELECT d FROM a) - INTERVAL 10 MONTH AS DATE)
GROUP BY s.snapshot_id, s.price
