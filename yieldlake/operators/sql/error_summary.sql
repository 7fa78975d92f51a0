-- Failed funds of the latest snapshot run per message, with their sorted tickers.
SELECT message, count(*) AS funds, string_agg(ticker, ' ' ORDER BY ticker) AS tickers
FROM fund_errors
WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)
GROUP BY message
ORDER BY message
