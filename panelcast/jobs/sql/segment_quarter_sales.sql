-- Quarterly sales with the segment of the reporting place.
SELECT yr, f.qtr, f.province, f.city, f.district, pchc, 'CA' AS mkt, f.pack_id,
       coalesce(r.seg, if(f.city = '榕湾', 6, 1)) AS seg, units, sales
FROM (
    SELECT yr, qtr, province, city, district, pchc, pack_id, sum(units) AS units, sum(sales) AS sales
    FROM combined_fact GROUP BY ALL
) f
LEFT JOIN (FROM market_rules WHERE kind = 'segment') r ON f.province IS NOT DISTINCT FROM r.province
    AND f.city IS NOT DISTINCT FROM r.city
    AND (f.city IS NULL OR f.city NOT IN ('澜浦', '榕湾') OR f.district IS NOT DISTINCT FROM r.district)
