-- The feed's spellings without exactly one pack.
SELECT f.* EXCLUDE (row_count, amount),
       CASE WHEN count(listed) = 0 THEN 'not_listed' WHEN count(code) = 0 THEN 'no_code' ELSE 'ambiguous' END AS reason,
       row_count, amount
FROM (
    SELECT molecule_desc, prd_desc, spec, dosage, pack, mnf_desc, count(*) AS row_count,
           coalesce(sum(amount), 0) AS amount
    FROM province_feed GROUP BY ALL
) f
LEFT JOIN (SELECT *, true AS listed, lpad(pack_id, greatest(7, length(pack_id))::INT, '0') AS code FROM sku_lookup) s
    ON f.prd_desc = coalesce(s.prd_desc, '无')
    AND f.molecule_desc IS NOT DISTINCT FROM s.molecule_desc
    AND f.spec IS NOT DISTINCT FROM s.spec
    AND f.dosage IS NOT DISTINCT FROM s.dosage
    AND f.pack IS NOT DISTINCT FROM s.pack
    AND f.mnf_desc IS NOT DISTINCT FROM s.mnf_desc
GROUP BY ALL
HAVING count(DISTINCT code) <> 1
