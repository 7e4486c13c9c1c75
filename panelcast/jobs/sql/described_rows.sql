-- Priced rows after the manual scaling, with every combination of product matches.
SELECT pchc, panel_all, pack_id, 'CHC' AS channel, province, city, qtr, atc4_code[1:4] AS atc3, mkt, molecule_desc,
       regexp_replace(left(prd_desc, -3), '[\t-\r\x{85}\p{Z}]+$', '') AS prod_desc_en, local_name AS prod_desc_cn,
       pck_desc, corp_desc, sales * scale AS sales, units * scale AS units,
       nullif(units * scale * pack_size, 'NaN') AS dosage_units
FROM (SELECT *, if(city = '澜浦' AND panel_all = 0, 0.5, 1) AS scale FROM priced_fact)
LEFT JOIN product_master USING (pack_id)
LEFT JOIN (SELECT DISTINCT pack_id, local_name FROM pack_reference_load) USING (pack_id)
LEFT JOIN (SELECT DISTINCT pack_id, pack_size FROM pack_reference_load) USING (pack_id)
