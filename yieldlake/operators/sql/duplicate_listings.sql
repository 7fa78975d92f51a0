-- Tickers with two or more entries (snapshots and errors) in one run.
SELECT run_id, ticker, count(*) AS entries, list_sort(list(position)) AS positions
FROM (SELECT run_id, ticker, position FROM fund_snapshots UNION ALL SELECT run_id, ticker, position FROM fund_errors)
GROUP BY run_id, ticker HAVING count(*) >= 2
