-- Snapshots of the greatest run id among stored snapshots.
SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)
