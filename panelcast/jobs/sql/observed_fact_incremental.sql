-- The observed fact's monthly totals after each month's arrivals. A line counts from its earliest arrival.
WITH province_rows AS (
    SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y%m') AS load_month FROM province_feed
), city_rows AS (
    SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y%m') AS load_month FROM city_feed_lines
), lines AS (
    SELECT NULL AS layout, yr::VARCHAR AS yr, ym::VARCHAR AS ym, qtr,
           regexp_replace(province, '[省市]', '', 'g') AS province,
           CASE city WHEN '市辖区' THEN '岚京' ELSE replace(city, '市', '') END AS city,
           county AS district, hospital_name AS hospital,
           lpad(s.pack_id, greatest(7, length(s.pack_id))::INT, '0') AS pack_id,
           volume AS units, amount AS sales, min(load_month) AS first_load
    FROM province_rows f
    JOIN sku_lookup s ON f.prd_desc = coalesce(s.prd_desc, '无')
        AND f.molecule_desc IS NOT DISTINCT FROM s.molecule_desc
        AND f.spec IS NOT DISTINCT FROM s.spec
        AND f.dosage IS NOT DISTINCT FROM s.dosage
        AND f.pack IS NOT DISTINCT FROM s.pack
        AND f.mnf_desc IS NOT DISTINCT FROM s.mnf_desc
    GROUP BY ALL
    UNION ALL
    SELECT layout, ym[1:4], ym, ym[1:4] || if(ym[5:6] BETWEEN '01' AND '12', 'Q' || ((ym[5:6]::INT + 2) // 3), ''),
           '岭泽', '榕湾', NULL, hospital, lpad(pfc, greatest(7, length(pfc))::INT, '0'), units, sales, min(load_month)
    FROM city_feed_parse JOIN city_rows USING (line_id)
    WHERE status = 'ok'
    GROUP BY ALL
), facts AS (
    SELECT load_month, yr, ym, qtr, pchc, pack_id,
           if(abs(sum(units)) >= 1e-9, sum(units), 0) AS units, if(abs(sum(sales)) >= 1e-9, sum(sales), 0) AS sales
    FROM lines l
    JOIN (SELECT DISTINCT province, city, district, hospital, pchc FROM outlet_name_map) m
        ON l.province IS NOT DISTINCT FROM m.province
        AND l.city IS NOT DISTINCT FROM m.city
        AND l.hospital IS NOT DISTINCT FROM m.hospital
        AND (l.layout IS NOT NULL OR l.district IS NOT DISTINCT FROM m.district)
    JOIN (SELECT load_month FROM province_rows UNION SELECT load_month FROM city_rows) ON load_month >= first_load
    WHERE pack_id IN (SELECT pack_id FROM market_rules WHERE kind = 'market_pack')
      AND l.city IN (SELECT city FROM market_rules WHERE kind = 'target_city')
    GROUP BY ALL
)
SELECT load_month, ym, count(*) AS row_count, count(DISTINCT pchc) AS outlets, sum(units) AS units, sum(sales) AS sales
FROM facts
GROUP BY ALL
