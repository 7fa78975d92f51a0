-- Per failing ticker: errors, failing runs and the longest streak of consecutive failing runs.
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS rn FROM (
        SELECT DISTINCT run_id FROM (SELECT run_id FROM fund_snapshots UNION ALL SELECT run_id FROM fund_errors)
        WHERE run_id IS NOT NULL)
),
f AS (SELECT DISTINCT e.ticker, r.rn FROM fund_errors e JOIN runs r ON e.run_id = r.run_id WHERE e.ticker IS NOT NULL),
isl AS (SELECT ticker, rn - row_number() OVER (PARTITION BY ticker ORDER BY rn) AS g FROM f),
st AS (SELECT ticker, max(c) AS longest FROM (SELECT ticker, g, count(*) AS c FROM isl GROUP BY ticker, g) GROUP BY ticker)
SELECT e.ticker, count(*) AS errors, count(DISTINCT e.run_id) AS runs_failed,
       min(e.run_id) AS first_error_run, max(e.run_id) AS last_error_run,
       coalesce(max(st.longest), 0) AS longest_streak
FROM fund_errors e LEFT JOIN st ON e.ticker = st.ticker
WHERE e.ticker IS NOT NULL GROUP BY e.ticker
