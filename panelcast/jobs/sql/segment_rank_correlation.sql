-- The correlation of the average ranks of actual and predicted sales.
WITH ranked AS (
    SELECT *, (rank() OVER actual + count(*) OVER actual) / 2 AS y,
           (rank() OVER predicted + count(*) OVER predicted) / 2 AS x
    FROM fitted_grid
    WINDOW actual AS (PARTITION BY qtr, pack_id, seg ORDER BY round(sales, 6)),
           predicted AS (PARTITION BY qtr, pack_id, seg ORDER BY sign(slope) * est_income)
)
SELECT qtr, pack_id, mkt, seg, panel_rows,
       nullif(corr(x, y) FILTER (isfinite(slope) AND slope <> 0), 'NaN') AS spearman_cor
FROM ranked
GROUP BY ALL
