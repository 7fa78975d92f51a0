-- Relative distance of the largest and smallest payout from the mean, per snapshot.
WITH p AS (SELECT DISTINCT * FROM fund_payouts WHERE snapshot_id IS NOT NULL),
g AS (SELECT snapshot_id, sum(amount) AS total, CAST(count(*) AS INTEGER) AS n, max(amount) AS mx, min(amount) AS mn
      FROM p GROUP BY snapshot_id)
SELECT snapshot_id,
       CAST(mx * n - total AS DOUBLE) / CAST(total AS DOUBLE) AS swing_up,
       CAST(total - mn * n AS DOUBLE) / CAST(total AS DOUBLE) AS swing_down
FROM g WHERE total <> 0
