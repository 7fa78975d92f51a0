-- Payment dates carrying at least 0.2% of all payout rows, with their row counts.
SELECT paid_on, CAST(count(*) AS DOUBLE) AS approx_rows FROM fund_payouts GROUP BY paid_on
HAVING count(*) >= 0.002 * (SELECT count(*) FROM fund_payouts)
