-- Monthly base-year units and sales per place, outlet and pack.
SELECT f.*, l.molecule_desc
FROM (
    SELECT ym[1:4] AS yr, ym,
           CASE WHEN regexp_full_match(ym, '2018(0[1-9]|1[0-2])') THEN '2018Q' || ((ym[5:6]::INT + 2) // 3)
                ELSE '2018' END AS qtr,
           regexp_replace(province, '[省市]', '', 'g') AS province, replace(city, '市', '') AS city, district,
           coalesce(pchc, pchc_v2) AS pchc, lpad(pfc, greatest(7, length(pfc))::INT, '0') AS pack_id,
           if(abs(sum(units)) >= 1e-9, sum(units), 0) AS units, if(abs(sum(amount)) >= 1e-9, sum(amount), 0) AS sales
    FROM base_year_feed
    WHERE coalesce(pchc, pchc_v2) IS NOT NULL AND prd_desc IS NOT NULL
    GROUP BY ALL
) f
LEFT JOIN molecule_labels l ON f.pack_id IS NOT DISTINCT FROM l.pack_id
