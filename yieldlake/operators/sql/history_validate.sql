-- Rows breaking each declared constraint of the stored tables.
SELECT 'fund_snapshots' AS table_name, 'null_required' AS rule, count(*) AS violations FROM fund_snapshots
WHERE run_id IS NULL OR url IS NULL OR ticker IS NULL OR fund_type IS NULL OR sector IS NULL OR shares IS NULL OR holders IS NULL
UNION ALL
SELECT 'fund_snapshots', 'duplicate_id', coalesce(sum(n - 1), 0)
FROM (SELECT snapshot_id, count(*) AS n FROM fund_snapshots WHERE snapshot_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'fund_payouts', 'null_required', count(*) FROM fund_payouts WHERE paid_on IS NULL OR price_then IS NULL OR amount IS NULL
UNION ALL
SELECT 'fund_payouts', 'orphan', count(*) FROM fund_payouts p
WHERE p.snapshot_id IS NULL OR p.snapshot_id NOT IN (SELECT snapshot_id FROM fund_snapshots WHERE snapshot_id IS NOT NULL)
UNION ALL
SELECT 'fund_payouts', 'repeated_row', coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM fund_payouts GROUP BY snapshot_id, row_no, paid_on, price_then, amount)
UNION ALL
SELECT 'fund_errors', 'null_required', count(*) FROM fund_errors WHERE run_id IS NULL OR ticker IS NULL OR message IS NULL
UNION ALL
SELECT 'fund_errors', 'duplicate_id', coalesce(sum(n - 1), 0)
FROM (SELECT error_id, count(*) AS n FROM fund_errors WHERE error_id IS NOT NULL GROUP BY 1)
