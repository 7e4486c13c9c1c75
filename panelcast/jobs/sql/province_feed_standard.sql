-- The provinces' distinct purchase lines with their packs and outlet codes.
SELECT yr, ym, qtr, l.province, l.city, l.district, l.hospital, m.pchc, pack_id, units, sales
FROM (
    SELECT DISTINCT yr::VARCHAR AS yr, ym::VARCHAR AS ym, qtr, regexp_replace(province, '[省市]', '', 'g') AS province,
           CASE city WHEN '市辖区' THEN '岚京' ELSE replace(city, '市', '') END AS city,
           county AS district, hospital_name AS hospital,
           lpad(s.pack_id, greatest(7, length(s.pack_id))::INT, '0') AS pack_id, volume AS units, amount AS sales
    FROM province_feed f
    LEFT JOIN sku_lookup s ON f.prd_desc = coalesce(s.prd_desc, '无')
        AND f.molecule_desc IS NOT DISTINCT FROM s.molecule_desc
        AND f.spec IS NOT DISTINCT FROM s.spec
        AND f.dosage IS NOT DISTINCT FROM s.dosage
        AND f.pack IS NOT DISTINCT FROM s.pack
        AND f.mnf_desc IS NOT DISTINCT FROM s.mnf_desc
) l
LEFT JOIN (SELECT DISTINCT province, city, district, hospital, pchc FROM outlet_name_map) m
    ON l.province IS NOT DISTINCT FROM m.province
    AND l.city IS NOT DISTINCT FROM m.city
    AND l.district IS NOT DISTINCT FROM m.district
    AND l.hospital IS NOT DISTINCT FROM m.hospital
