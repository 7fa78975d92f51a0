-- Latest-run funds with every metric; yields in percent, all rounded after 12 places.
WITH latest AS (
    SELECT * FROM fund_snapshots
    WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)
      AND price IS NOT NULL AND price <> 0
),
p AS (
    SELECT DISTINCT snapshot_id, row_no, paid_on, price_then, amount
    FROM fund_payouts WHERE snapshot_id IS NOT NULL
),
stats AS (
    SELECT p.snapshot_id,
           sum(CASE WHEN p.paid_on > CAST(CAST(substr(l.run_id, 1, 10) AS DATE) - INTERVAL 10 MONTH AS DATE)
                    THEN p.amount END) AS trailing_sum,
           sum(CASE WHEN year(p.paid_on) = year(CAST(substr(l.run_id, 1, 10) AS DATE))
                    THEN p.amount END) AS year_sum,
           sum(p.amount) AS total,
           CAST(count(*) AS INTEGER) AS n,
           max(p.amount) AS mx,
           min(p.amount) AS mn
    FROM p JOIN latest l ON p.snapshot_id = l.snapshot_id
    GROUP BY p.snapshot_id
)
SELECT l.snapshot_id, l.ticker, l.fund_type, l.sector, l.price,
       CAST(round(CAST(l.dividend_yield AS DECIMAL(28,12)), 2) AS DOUBLE) AS dividend_yield,
       CAST(round(CAST(CAST(s.trailing_sum AS DOUBLE) / l.price AS DECIMAL(28,12)) * 100, 2) AS DOUBLE) AS trailing_yield,
       CAST(round(CAST(CAST(s.year_sum AS DOUBLE) / l.price AS DECIMAL(28,12)) * 100, 2) AS DOUBLE) AS year_yield,
       CAST(round(CAST(l.price_to_book AS DECIMAL(28,12)), 2) AS DOUBLE) AS price_to_book,
       CAST(s.mx * s.n - s.total AS DOUBLE) / CAST(s.total AS DOUBLE) AS swing_up,
       CAST(s.total - s.mn * s.n AS DOUBLE) / CAST(s.total AS DOUBLE) AS swing_down,
       l.url, l.notes
FROM latest l JOIN stats s ON l.snapshot_id = s.snapshot_id
WHERE s.trailing_sum IS NOT NULL AND s.year_sum IS NOT NULL AND s.total <> 0
