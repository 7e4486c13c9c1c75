-- Sales by the level that priced them.
SELECT *, if(isfinite(sum(sales) OVER whole), sales / sum(sales) OVER whole, NULL) AS share
FROM (
    SELECT city, qtr, price_level, count(*) AS row_count, count(DISTINCT pack_id) AS packs, sum(sales) AS sales,
           sum(if(price IS NULL OR price < 0 OR isinf(price), sales, 0)) AS unusable_sales
    FROM priced_fact GROUP BY ALL
)
WINDOW whole AS (PARTITION BY city, qtr)
