-- Average prices at six levels.
WITH levels AS (
    SELECT 1 AS price_level, pack_id, NULL AS yr, qtr, province, city, units, sales FROM observed_fact
    UNION ALL SELECT 1, pack_id, NULL, qtr, province, city, units, sales FROM imputed_rows
    UNION ALL SELECT 2, pack_id, yr, NULL, province, city, units, sales FROM observed_fact
    UNION ALL SELECT 3, pack_id, NULL, qtr, province, NULL, units, sales FROM observed_fact
    UNION ALL SELECT 4, pack_id, yr, NULL, province, NULL, units, sales FROM observed_fact
    UNION ALL SELECT 5, pack_id, NULL, qtr, NULL, NULL, units, sales FROM observed_fact
    UNION ALL SELECT 6, pack_id, yr, NULL, NULL, NULL, units, sales FROM observed_fact
), sums AS (
    SELECT * EXCLUDE (units, sales), if(abs(sum(units)) >= 1e-6, sum(units), 0) AS units,
           if(abs(sum(sales)) >= 1e-6, sum(sales), 0) AS sales
    FROM levels GROUP BY ALL
)
SELECT * EXCLUDE (units, sales), nullif(sales / if(units = 0, 0, units), 'NaN') AS price FROM sums
