-- Projected rows with the most specific known price, or an override.
WITH cells AS (
    SELECT DISTINCT pack_id, yr, qtr, province, city FROM projected_fact
), offers AS (
    SELECT c.*, price_level, 0 AS rule_no, price
    FROM cells c JOIN price_ladder l ON c.pack_id IS NOT DISTINCT FROM l.pack_id
    WHERE price IS NOT NULL
      AND if(price_level IN (1, 3, 5), c.qtr IS NOT DISTINCT FROM l.qtr, c.yr IS NOT DISTINCT FROM l.yr)
      AND (price_level > 4 OR c.province IS NOT DISTINCT FROM l.province)
      AND (price_level > 2 OR c.city IS NOT DISTINCT FROM l.city)
    UNION ALL
    SELECT c.*, 0, rule_no, rule_value
    FROM cells c JOIN market_rules r ON c.pack_id = r.pack_id AND c.qtr = r.qtr AND c.city = r.city
    WHERE kind = 'price_override' AND rule_value IS NOT NULL
), chosen AS (
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY pack_id, qtr, province, city ORDER BY price_level, rule_no) = 1
)
SELECT p.* EXCLUDE (sales, panel_all), price, price_level, nullif(sales / if(price = 0, 0, price), 'NaN') AS units,
       sales, panel_all
FROM projected_fact p
LEFT JOIN chosen c ON p.pack_id IS NOT DISTINCT FROM c.pack_id
    AND p.qtr IS NOT DISTINCT FROM c.qtr
    AND p.province IS NOT DISTINCT FROM c.province
    AND p.city IS NOT DISTINCT FROM c.city
