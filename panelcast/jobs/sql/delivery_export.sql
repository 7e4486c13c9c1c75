-- The control totals that the exported files must have.
SELECT nullif(mkt, '') AS mkt, nullif(city, '') AS city, count(*) AS row_count, count(DISTINCT pack_id) AS packs,
       min(pack_id) AS first_pack, coalesce(sum(sales), 0) AS sales, coalesce(sum(units), 0) AS units,
       coalesce(sum(dosage_units), 0) AS dosage_units
FROM market_delivery
GROUP BY ALL
