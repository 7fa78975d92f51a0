-- Stated last payout against the newest row of the latest run's payout tables.
WITH l AS (SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)),
p AS (SELECT x.snapshot_id, max(x.amount) AS shown FROM fund_payouts x JOIN l ON x.snapshot_id = l.snapshot_id
      WHERE x.row_no = 0 GROUP BY 1)
SELECT l.snapshot_id, l.ticker, l.last_payout, p.shown AS shown_amount,
       CASE WHEN l.last_payout IS NULL THEN NULL
            ELSE round(CAST(l.last_payout AS DECIMAL(30,12)), 8) = p.shown END AS matches
FROM l JOIN p ON p.snapshot_id = l.snapshot_id
