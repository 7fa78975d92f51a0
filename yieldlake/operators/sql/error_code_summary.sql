-- Failures per run and error code.
WITH c AS (
SELECT error_id, run_id, ticker,
  CASE
    WHEN contains(message, 'Timed out') OR contains(message, 'timeout:') THEN 'timeout'
    WHEN contains(message, 'no such element') THEN 'missing_element'
    WHEN regexp_matches(regexp_replace(message, '^\s+|\s+$', '', 'g'), '^''[^''\s]+''$') THEN 'missing_label'
    WHEN contains(message, 'could not convert string to float') OR contains(message, 'invalid literal for int()') THEN 'bad_number'
    WHEN contains(message, 'does not match format') OR contains(message, 'unconverted data remains')
         OR contains(message, 'out of range for month') THEN 'bad_date'
    WHEN contains(message, 'list index out of range') THEN 'short_row'
    WHEN contains(message, 'net::ERR_') THEN 'fetch_failed'
    ELSE 'other'
  END AS code
FROM fund_errors
)
SELECT run_id, code, count(*) AS errors, count(DISTINCT ticker) AS tickers FROM c GROUP BY run_id, code
