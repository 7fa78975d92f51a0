-- Each distinct stored payout row with its number of copies.
SELECT snapshot_id, row_no, paid_on, price_then, amount, count(*) AS copies
FROM fund_payouts GROUP BY snapshot_id, row_no, paid_on, price_then, amount
