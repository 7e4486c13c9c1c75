-- The city's distinct purchase lines with their outlet codes.
SELECT ym[1:4] AS yr, ym,
       ym[1:4] || if(ym[5:6] BETWEEN '01' AND '12', 'Q' || ((ym[5:6]::INT + 2) // 3), '') AS qtr,
       '岭泽' AS province, '榕湾' AS city, m.district, l.hospital, m.pchc, pack_id, units, sales
FROM (
    SELECT DISTINCT layout, ym, hospital, lpad(pfc, greatest(7, length(pfc))::INT, '0') AS pack_id, units, sales
    FROM city_feed_parse JOIN city_feed_lines USING (line_id)
    WHERE status = 'ok'
) l
LEFT JOIN (
    SELECT DISTINCT district, hospital, pchc FROM outlet_name_map WHERE province = '岭泽' AND city = '榕湾'
) m ON l.hospital = m.hospital
