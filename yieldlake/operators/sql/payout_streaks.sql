-- Per latest-run snapshot: paid months and the longest run of consecutive paid months.
WITH l AS (SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)),
m AS (
    SELECT DISTINCT x.snapshot_id, CAST(date_trunc('month', x.paid_on) AS DATE) AS month,
           year(x.paid_on) * 12 + month(x.paid_on) AS mno
    FROM fund_payouts x JOIN l ON x.snapshot_id = l.snapshot_id WHERE x.amount > 0
),
isl AS (SELECT snapshot_id, mno - row_number() OVER (PARTITION BY snapshot_id ORDER BY mno) AS g FROM m),
st AS (SELECT snapshot_id, max(c) AS longest FROM (SELECT snapshot_id, g, count(*) AS c FROM isl GROUP BY 1, 2) GROUP BY 1),
agg AS (SELECT snapshot_id, count(*) AS n, max(month) AS last_month FROM m GROUP BY 1)
SELECT l.snapshot_id, l.ticker, coalesce(agg.n, 0) AS months_paid, coalesce(st.longest, 0) AS longest_streak,
       agg.last_month AS last_paid_month
FROM l LEFT JOIN agg ON agg.snapshot_id = l.snapshot_id LEFT JOIN st ON st.snapshot_id = l.snapshot_id
