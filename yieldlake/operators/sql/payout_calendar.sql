-- Per payment month of the latest run's payout tables: funds, rows and total paid.
WITH l AS (SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)),
p AS (SELECT DISTINCT x.* FROM fund_payouts x JOIN l ON x.snapshot_id = l.snapshot_id)
SELECT CAST(date_trunc('month', p.paid_on) AS DATE) AS month, count(DISTINCT l.ticker) AS funds,
       count(*) AS payouts, CAST(sum(p.amount) AS DECIMAL(38,8)) AS total_amount
FROM p JOIN l ON p.snapshot_id = l.snapshot_id GROUP BY 1
