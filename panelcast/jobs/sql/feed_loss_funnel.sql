-- Rows and sums by feed and fate.
WITH fates AS (
    SELECT feed, units, sales, CASE
        WHEN NOT in_cities THEN 'outside_cities'
        WHEN pack_id IS NULL THEN 'no_pack'
        WHEN NOT in_market THEN 'outside_market'
        WHEN pchc IS NULL THEN 'no_outlet'
        ELSE 'kept' END AS fate
    FROM standard_lines
    UNION ALL
    SELECT 'base_year', units, amount,
           CASE WHEN pchc IS NULL AND pchc_v2 IS NULL THEN 'no_outlet' WHEN prd_desc IS NULL THEN 'no_pack'
                ELSE 'kept' END
    FROM base_year_feed
)
SELECT feed, fate, count(*) AS row_count, coalesce(sum(units), 0) AS units, coalesce(sum(sales), 0) AS sales
FROM fates
GROUP BY ALL
