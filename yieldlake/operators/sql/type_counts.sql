-- Stored funds of the latest run per fund type.
SELECT fund_type, count(*) AS funds
FROM fund_snapshots
WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)
GROUP BY fund_type
ORDER BY funds DESC, fund_type
