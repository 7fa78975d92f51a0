-- Payments shown with more than one distinct amount across runs.
WITH j AS (
    SELECT s.ticker, s.run_id, p.paid_on, p.amount
    FROM (SELECT DISTINCT * FROM fund_payouts WHERE snapshot_id IS NOT NULL) p
    JOIN fund_snapshots s ON p.snapshot_id = s.snapshot_id
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker, paid_on ORDER BY run_id, amount) AS k_first,
           row_number() OVER (PARTITION BY ticker, paid_on ORDER BY run_id DESC, amount DESC) AS k_last
    FROM j
)
SELECT ticker, paid_on, count(DISTINCT amount) AS versions, min(amount) AS min_amount, max(amount) AS max_amount,
       max(CASE WHEN k_first = 1 THEN amount END) AS first_amount,
       max(CASE WHEN k_last = 1 THEN amount END) AS last_amount
FROM r GROUP BY ticker, paid_on HAVING count(DISTINCT amount) >= 2
