-- Per stored run: snapshots, errors, error rate, distinct payouts and last position.
WITH s AS (SELECT run_id, count(*) AS n, max(position) AS mp FROM fund_snapshots GROUP BY run_id),
e AS (SELECT run_id, count(*) AS n, max(position) AS mp FROM fund_errors GROUP BY run_id),
p AS (
    SELECT s.run_id, count(*) AS n
    FROM (SELECT DISTINCT * FROM fund_payouts WHERE snapshot_id IS NOT NULL) x
    JOIN fund_snapshots s ON x.snapshot_id = s.snapshot_id GROUP BY s.run_id
),
runs AS (SELECT run_id FROM s UNION SELECT run_id FROM e)
SELECT r.run_id,
       coalesce(s.n, 0) AS snapshots, coalesce(e.n, 0) AS errors,
       coalesce(s.n, 0) + coalesce(e.n, 0) AS entries,
       CAST(coalesce(e.n, 0) AS DOUBLE) / (coalesce(s.n, 0) + coalesce(e.n, 0)) AS error_rate,
       coalesce(p.n, 0) AS payouts,
       CAST(CASE WHEN s.mp IS NULL THEN e.mp WHEN e.mp IS NULL THEN s.mp ELSE greatest(s.mp, e.mp) END AS INTEGER) AS max_position,
       coalesce(r.run_id = (SELECT max(run_id) FROM fund_snapshots), false) AS is_latest
FROM runs r LEFT JOIN s ON s.run_id = r.run_id LEFT JOIN e ON e.run_id = r.run_id LEFT JOIN p ON p.run_id = r.run_id
WHERE r.run_id IS NOT NULL
