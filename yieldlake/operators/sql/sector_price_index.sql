-- Equal-weight price index per fund type and sector, chained from 100 run to run.
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS rn
    FROM (SELECT DISTINCT run_id FROM fund_snapshots WHERE run_id IS NOT NULL)
),
rows AS (
    SELECT s.run_id, r.rn, s.ticker, s.fund_type, s.sector, s.price
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, ticker ORDER BY position) AS k FROM fund_snapshots) s
    JOIN runs r ON r.run_id = s.run_id WHERE s.k = 1
),
moves AS (
    SELECT c.fund_type, c.sector, c.rn, avg(c.price / p.price) AS factor, count(*) AS n
    FROM rows c JOIN rows p
      ON p.ticker = c.ticker AND p.fund_type = c.fund_type AND p.sector = c.sector AND p.rn = c.rn - 1
    WHERE c.price IS NOT NULL AND c.price <> 0 AND p.price IS NOT NULL AND p.price <> 0
    GROUP BY c.fund_type, c.sector, c.rn
),
starts AS (SELECT fund_type, sector, min(rn) AS first_no FROM rows GROUP BY fund_type, sector),
grid AS (SELECT s.fund_type, s.sector, r.rn, r.run_id FROM starts s JOIN runs r ON r.rn >= s.first_no)
SELECT g.run_id, g.fund_type, g.sector,
       100 * exp(sum(ln(coalesce(m.factor, 1))) OVER (PARTITION BY g.fund_type, g.sector ORDER BY g.rn
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index_value,
       coalesce(m.n, 0) AS constituents
FROM grid g LEFT JOIN moves m ON m.fund_type = g.fund_type AND m.sector = g.sector AND m.rn = g.rn
