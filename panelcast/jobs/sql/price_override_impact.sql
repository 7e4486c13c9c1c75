-- Each manual price in use beside the ladder's.
WITH manual AS (
    SELECT province, city, yr, qtr, pack_id, sum(sales) AS sales, price AS manual_price
    FROM priced_fact WHERE price_level = 0 AND isfinite(sales) GROUP BY ALL
)
SELECT m.* EXCLUDE (yr), price AS ladder_price, price_level AS ladder_level,
       sales / if(manual_price = 0, 0, manual_price) AS manual_units, sales / if(price = 0, 0, price) AS ladder_units
FROM manual m
LEFT JOIN price_ladder l ON m.pack_id = l.pack_id AND price IS NOT NULL
    AND if(price_level IN (1, 3, 5), m.qtr = l.qtr, m.yr = l.yr)
    AND (price_level > 4 OR m.province IS NOT DISTINCT FROM l.province)
    AND (price_level > 2 OR m.city = l.city)
QUALIFY row_number() OVER (PARTITION BY m.province, m.city, m.qtr, m.pack_id ORDER BY price_level) = 1
