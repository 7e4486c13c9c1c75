-- The grid's positive actual or predicted sales, and which of the two each is.
WITH predicted AS (
    SELECT g.*, panel_all = 1 OR est_income IS NULL AS is_actual, nullif(est_income * slope, 'NaN') AS unscaled,
           nullif(if(unscaled < 0, 0, unscaled) * r.rule_value, 'NaN') AS scaled, r.rule_value AS factor
    FROM frame_sales_grid g
    LEFT JOIN segment_slopes s ON g.qtr IS NOT DISTINCT FROM s.qtr
        AND g.pack_id IS NOT DISTINCT FROM s.pack_id
        AND g.seg IS NOT DISTINCT FROM s.seg
    LEFT JOIN (FROM market_rules WHERE kind = 'factor') r ON g.mkt = r.mkt AND g.seg IS NOT DISTINCT FROM r.seg
)
SELECT qtr[1:4] AS yr, qtr, province, city, seg, pchc, mkt, pack_id, if(is_actual, sales, scaled) AS sales, panel_all,
       is_actual, factor
FROM predicted
WHERE if(is_actual, sales, scaled) > 0
