-- Rows, runs and run range of each stored table.
SELECT 'fund_snapshots' AS table_name, count(*) AS row_count, count(DISTINCT run_id) AS runs,
       min(run_id) AS first_run, max(run_id) AS last_run FROM fund_snapshots
UNION ALL
SELECT 'fund_payouts', (SELECT count(*) FROM fund_payouts), count(DISTINCT s.run_id), min(s.run_id), max(s.run_id)
FROM fund_payouts p JOIN fund_snapshots s ON p.snapshot_id = s.snapshot_id
UNION ALL
SELECT 'fund_errors', count(*), count(DISTINCT run_id), min(run_id), max(run_id) FROM fund_errors
