-- Distinct payout rows with the snapshot that showed them.
SELECT p.snapshot_id, s.run_id, s.ticker, s.price, p.row_no, p.paid_on, p.price_then, p.amount
FROM (SELECT DISTINCT * FROM fund_payouts WHERE snapshot_id IS NOT NULL) p
JOIN fund_snapshots s ON p.snapshot_id = s.snapshot_id
