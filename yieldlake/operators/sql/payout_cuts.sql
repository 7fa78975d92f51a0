-- Latest-run funds whose newest payout fell below 0.8 x the mean of the six before it.
WITH l AS (SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)),
d AS (
    SELECT x.snapshot_id, l.ticker, x.paid_on, max(x.amount) AS amount
    FROM fund_payouts x JOIN l ON x.snapshot_id = l.snapshot_id GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY paid_on DESC) AS k FROM d),
g AS (
    SELECT snapshot_id, ticker, count(*) AS n,
           max(CASE WHEN k = 1 THEN paid_on END) AS last_paid_on,
           max(CASE WHEN k = 1 THEN amount END) AS last_amount,
           sum(CASE WHEN k > 1 THEN amount END) AS prior_sum
    FROM r WHERE k <= 7 GROUP BY 1, 2
)
SELECT snapshot_id, ticker, last_paid_on, CAST(last_amount AS DOUBLE) AS last_amount,
       CAST(prior_sum AS DOUBLE) / 6 AS prior_mean,
       CAST(last_amount AS DOUBLE) / (CAST(prior_sum AS DOUBLE) / 6) AS ratio
FROM g WHERE n >= 7 AND prior_sum > 0 AND last_amount * 6 < 0.8 * prior_sum
