-- What a holder of each fund earned over its priced runs, payouts included.
WITH r AS (
  SELECT *, CAST(substr(run_id, 1, 10) AS DATE) AS day FROM fund_snapshots WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY position, snapshot_id) = 1
),
steps AS (
  SELECT ticker, run_id, snapshot_id, price, day, lag(price) OVER w AS price_before, lag(day) OVER w AS day_before
  FROM r WINDOW w AS (PARTITION BY ticker ORDER BY run_id)
),
paid AS (
  SELECT s.snapshot_id, sum(p.amount) AS paid
  FROM steps s JOIN (SELECT DISTINCT * FROM fund_payouts) p
    ON p.snapshot_id = s.snapshot_id AND p.paid_on > s.day_before AND p.paid_on <= s.day
  GROUP BY s.snapshot_id
),
valued AS (
  SELECT s.*, product(coalesce((s.price + coalesce(CAST(paid AS DOUBLE), 0)) / price_before, 1))
              OVER (PARTITION BY ticker ORDER BY run_id) AS value
  FROM steps s LEFT JOIN paid USING (snapshot_id)
),
fallen AS (SELECT *, value / max(value) OVER (PARTITION BY ticker ORDER BY run_id) AS rest FROM valued)
SELECT ticker, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS runs,
       arg_max(price, run_id) / arg_min(price, run_id) AS price_growth,
       arg_max(value, run_id) AS total_growth, min(rest) AS deepest_fall
FROM fallen GROUP BY ticker
