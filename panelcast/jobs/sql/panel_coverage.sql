-- The panel's part of each city and segment.
SELECT city, seg, count(*) AS frame_rows, count(*) FILTER (panel = 1) AS panel_rows,
       count(*) FILTER (panel = 1 AND pchc NOT IN (SELECT pchc FROM observed_fact)) AS imputed_panel_rows,
       count(*) FILTER (panel_all = 1 AND panel = 0) AS outlier_rows,
       count(*) FILTER (est_income IS NULL) AS no_income_rows,
       coalesce(sum(est_income), 0) AS income, coalesce(sum(est_income * panel), 0) AS panel_income,
       panel_income / nullif(income, 0) AS income_coverage
FROM projection_frame
GROUP BY city, seg
