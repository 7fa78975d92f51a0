-- One row per fund and payment date, valued from the latest run showing it.
WITH j AS (
    SELECT s.ticker, s.run_id, p.paid_on, p.amount, p.price_then
    FROM (SELECT DISTINCT * FROM fund_payouts WHERE snapshot_id IS NOT NULL) p
    JOIN fund_snapshots s ON p.snapshot_id = s.snapshot_id
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, paid_on
                                 ORDER BY run_id DESC, amount DESC, price_then DESC) AS k
    FROM j
)
SELECT ticker, paid_on,
       max(CASE WHEN k = 1 THEN amount END) AS amount,
       max(CASE WHEN k = 1 THEN price_then END) AS price_then,
       min(run_id) AS first_run, max(run_id) AS last_run, count(DISTINCT run_id) AS runs
FROM r GROUP BY ticker, paid_on
