-- Each city's outlets by falling sales.
SELECT *, row_number() OVER falling AS city_rank,
       sum(sales) OVER falling / sum(sales) OVER (PARTITION BY city) AS running_share
FROM (
    SELECT city, pchc, sum(sales) AS sales, bool_or(panel_all = 1) AS in_panel
    FROM projected_fact WHERE pchc IS NOT NULL AND isfinite(sales) GROUP BY ALL
)
WINDOW falling AS (PARTITION BY city ORDER BY round(sales, 4) DESC, pchc)
