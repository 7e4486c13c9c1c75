-- The manifest of a run: each stage's row count and total sales.
SELECT 1 AS stage_no, 'observed_fact' AS stage, count(*) AS row_count, coalesce(sum(sales), 0) AS sales_total
FROM observed_fact
UNION ALL SELECT 2, 'combined_fact', count(*), coalesce(sum(sales), 0) FROM combined_fact
UNION ALL SELECT 3, 'projected_fact', count(*), coalesce(sum(sales), 0) FROM projected_fact
UNION ALL SELECT 4, 'priced_fact', count(*), coalesce(sum(sales), 0) FROM priced_fact
UNION ALL SELECT 5, 'market_summary', count(*), coalesce(sum(sales), 0) FROM market_summary
UNION ALL SELECT 6, 'market_delivery', count(*), coalesce(sum(sales), 0) FROM market_delivery
UNION ALL SELECT 7, 'projection_rates', count(*), coalesce(sum(sales_proj), 0) FROM projection_rates
UNION ALL SELECT 8, 'price_check_matrix', count(*), NULL FROM price_check_matrix
UNION ALL SELECT 9, 'audit_long', count(*), coalesce(sum(sales), 0) FROM audit_long
UNION ALL SELECT 10, 'delivery_refreshed', count(*), coalesce(sum(sales), 0) FROM delivery_refreshed
