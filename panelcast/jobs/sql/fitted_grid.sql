-- The panel's grid rows with the slope of their fit.
SELECT g.*, panel_rows, slope
FROM panel_sales_grid g
JOIN segment_slopes s ON g.qtr IS NOT DISTINCT FROM s.qtr
    AND g.pack_id IS NOT DISTINCT FROM s.pack_id
    AND g.seg IS NOT DISTINCT FROM s.seg
