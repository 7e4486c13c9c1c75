-- The outlets that report under several places.
SELECT pchc, count(DISTINCT reported) AS places, province, city, district,
       count(*) FILTER (reported IS DISTINCT FROM [province, city, district]) AS moved_rows,
       coalesce(sum(sales) FILTER (reported IS DISTINCT FROM [province, city, district]), 0) AS moved_sales
FROM (SELECT pchc, [province, city, district] AS reported, sales FROM standard_lines WHERE in_market AND in_cities)
JOIN (SELECT DISTINCT pchc, province, city, district FROM observed_fact) USING (pchc)
GROUP BY pchc, province, city, district
HAVING places > 1
