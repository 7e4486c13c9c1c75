-- Delivered against audited sums.
WITH delivered AS (
    SELECT pack_id, qtr, coalesce(sum(sales), 0) AS sales, coalesce(sum(units), 0) AS units
    FROM market_delivery
    WHERE mkt = 'CA' AND regexp_full_match(qtr, '201[89]Q[1-4]|2020Q[12]')
    GROUP BY ALL
), audited AS (
    SELECT pack_id, qtr, coalesce(sum(sales), 0) AS sales, coalesce(sum(units), 0) AS units FROM audit_long GROUP BY ALL
)
SELECT pack_id, qtr, d.sales AS delivered_sales, d.units AS delivered_units, a.sales AS audit_sales,
       a.units AS audit_units, d.sales / nullif(a.sales, 0) AS sales_ratio,
       if(least(d.sales, d.units, a.sales, a.units) > 0 AND isfinite(d.sales + d.units + a.sales + a.units),
          (d.sales / d.units) / (a.sales / a.units), NULL) AS price_ratio
FROM delivered d FULL JOIN audited a USING (pack_id, qtr)
