-- The lookup keys with several entries.
WITH entries(lookup_name, parts) AS (
    SELECT 'outlet_name', [province, city, hospital]
    FROM (SELECT DISTINCT province, city, district, hospital, pchc FROM outlet_name_map)
    UNION ALL SELECT 'covariates', [pchc] FROM outlet_covariates WHERE pchc IS NOT NULL
    UNION ALL SELECT 'model_outliers', [pchc, mkt] FROM outlet_outliers WHERE pchc IS NOT NULL AND list_name <> 'manual'
    UNION ALL SELECT 'segment', [province, city, if(city IN ('澜浦', '榕湾'), district, NULL)]
    FROM market_rules WHERE kind = 'segment'
    UNION ALL SELECT 'factor', [mkt, seg::VARCHAR] FROM market_rules WHERE kind = 'factor'
    UNION ALL SELECT 'product', [pack_id] FROM product_master
    UNION ALL SELECT 'local_name', [pack_id]
    FROM (SELECT DISTINCT pack_id, local_name FROM pack_reference_load WHERE pack_id IS NOT NULL)
    UNION ALL SELECT 'pack_size', [pack_id]
    FROM (SELECT DISTINCT pack_id, pack_size FROM pack_reference_load WHERE pack_id IS NOT NULL)
)
SELECT lookup_name, array_to_string([coalesce(part, '') FOR part IN parts], '|') AS key_text, count(*) AS entries
FROM entries
GROUP BY lookup_name, parts
HAVING count(*) > 1
