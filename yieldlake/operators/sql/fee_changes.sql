-- Fee texts that differ from the fund's text in the run before that states one.
WITH stated AS (
    SELECT ticker, run_id, position, fees FROM fund_fees WHERE fees IS NOT NULL
    UNION ALL
    SELECT ticker, run_id, position, fees FROM fund_snapshots WHERE fees IS NOT NULL
),
one AS (
    SELECT * FROM stated
    QUALIFY row_number() OVER (PARTITION BY ticker, run_id ORDER BY position, fees) = 1
),
pairs AS (
    SELECT ticker, run_id,
           lag(run_id) OVER w AS previous_run, lag(fees) OVER w AS fees_before, fees AS fees_after
    FROM one WINDOW w AS (PARTITION BY ticker ORDER BY run_id)
)
SELECT * FROM pairs WHERE fees_before <> fees_after
