-- The senders without an outlet code.
SELECT feed, province, city, district, hospital, count(*) AS row_count, min(ym) AS first_ym, max(ym) AS last_ym,
       coalesce(sum(sales), 0) AS sales, coalesce(sum(sales) FILTER (in_market), 0) AS market_sales
FROM standard_lines
WHERE pchc IS NULL
GROUP BY ALL
