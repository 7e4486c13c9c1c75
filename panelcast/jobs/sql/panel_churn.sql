-- The outlets that stayed in, left or joined the panel.
SELECT if(o.pchc IS NULL, b.city, o.city) AS city,
       CASE WHEN o.pchc IS NULL THEN 'left' WHEN b.pchc IS NULL THEN 'joined' ELSE 'stayed' END AS status,
       count(*) AS outlets, coalesce(sum(b.sales), 0) AS base_sales, coalesce(sum(o.sales), 0) AS target_sales
FROM (SELECT pchc, min(city) AS city, sum(sales) AS sales FROM base_year_fact GROUP BY pchc) b
FULL JOIN (SELECT pchc, city, sum(sales) AS sales FROM observed_fact GROUP BY ALL) o ON b.pchc = o.pchc
GROUP BY ALL
