-- Four-quarter totals and growth on the year before.
WITH sums AS (
    SELECT mkt, city, pack_id, qtr, qtr[1:4]::INT * 4 + qtr[6]::INT AS n, coalesce(sum(sales), 0) AS sales
    FROM delivery_history WHERE regexp_full_match(qtr, '[0-9]{4}Q[1-4]') GROUP BY ALL
), annual AS (
    SELECT s.mkt, s.city, s.pack_id, s.qtr, s.sales, sum(e.sales) FILTER (e.n > s.n - 4) AS annual_sales,
           (count(*) FILTER (e.n > s.n - 4))::INT AS quarters_present,
           sum(e.sales) FILTER (e.n = s.n - 4) AS year_ago_sales
    FROM sums s
    JOIN sums e ON e.n BETWEEN s.n - 4 AND s.n AND s.mkt IS NOT DISTINCT FROM e.mkt
        AND s.city IS NOT DISTINCT FROM e.city
        AND s.pack_id IS NOT DISTINCT FROM e.pack_id
    GROUP BY ALL
)
SELECT *, if(year_ago_sales > 1e-6, sales / year_ago_sales, NULL) AS growth FROM annual
