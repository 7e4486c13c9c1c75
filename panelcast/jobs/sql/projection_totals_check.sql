-- The fact's sales against those on the grid.
SELECT coalesce(sum(s), 0) AS fact_sales, (SELECT coalesce(sum(sales), 0) FROM frame_sales_grid) AS grid_sales,
       coalesce(sum(s) FILTER (n = 0), 0) AS outside_sales,
       coalesce(sum((n - 1) * s) FILTER (n > 1), 0) AS repeated_sales,
       (SELECT coalesce(sum(sales), 0) FROM frame_sales_grid) > coalesce(sum(s), 0) * (1 + 1e-9) AS grid_exceeds_fact
FROM (
    SELECT sum(sales) AS s, (SELECT count(*) FROM projection_frame f WHERE f.pchc = c.pchc) AS n
    FROM combined_fact c GROUP BY pchc
)
