-- The change of a segment's total slope when one outlet is left out of the fit.
WITH outlets AS (
    SELECT seg, pchc, sum(sales) AS y, sum(est_income) AS x
    FROM projection_frame JOIN (SELECT pchc, sum(sales) AS sales FROM combined_fact GROUP BY pchc) USING (pchc)
    WHERE panel = 1
    GROUP BY ALL
)
SELECT seg, pchc, y / sum(y) OVER everyone AS sales_share, x / nullif(sum(x) OVER everyone, 0) AS income_share,
       (sum(y) OVER others / nullif(sum(x) OVER others, 0)) / (sum(y) OVER everyone / nullif(sum(x) OVER everyone, 0))
           - 1 AS slope_change
FROM outlets
WINDOW everyone AS (PARTITION BY seg),
       others AS (PARTITION BY seg ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
