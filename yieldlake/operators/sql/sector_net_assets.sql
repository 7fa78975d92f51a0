-- Net assets and holders per fund type and sector of the latest run, with asset share.
WITH l AS (SELECT * FROM fund_snapshots WHERE run_id = (SELECT max(run_id) FROM fund_snapshots)),
t AS (SELECT CAST(sum(net_assets) AS DOUBLE) AS total FROM l)
SELECT fund_type, sector, count(*) AS funds, CAST(sum(net_assets) AS DECIMAL(38,2)) AS net_assets,
       sum(holders) AS holders,
       CASE WHEN (SELECT total FROM t) = 0 THEN NULL
            ELSE CAST(sum(net_assets) AS DOUBLE) / (SELECT total FROM t) END AS asset_share
FROM l GROUP BY fund_type, sector
