-- Latest-run funds and net assets per registration year.
SELECT CAST(year(registered_on) AS INTEGER) AS registered_year, count(*) AS funds,
       CAST(sum(net_assets) AS DECIMAL(38,2)) AS net_assets
FROM fund_snapshots
WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)
GROUP BY year(registered_on)
