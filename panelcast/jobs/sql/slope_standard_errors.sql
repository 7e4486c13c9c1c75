-- The standard error of each slope from its residuals.
WITH errors AS (
    SELECT qtr, pack_id, mkt, seg, panel_rows, slope,
           if(panel_rows > 1 AND isfinite(slope),
              sqrt(sum((sales - slope * est_income) ^ 2) / (panel_rows * (panel_rows - 1))) / abs(avg(est_income)),
              NULL) AS slope_se
    FROM fitted_grid
    GROUP BY qtr, pack_id, mkt, seg, panel_rows, slope
)
SELECT *, slope_se / nullif(abs(slope), 0) AS relative_se FROM errors
