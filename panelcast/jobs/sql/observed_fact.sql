-- Monthly units and sales per outlet and pack, with one place per outlet.
WITH placed AS (
    SELECT yr, ym, qtr, pchc, pack_id, units, sales,
           first_value(l.province IGNORE NULLS) OVER outlet AS province,
           first_value(l.city IGNORE NULLS) OVER outlet AS city,
           first_value(l.district IGNORE NULLS) OVER outlet AS district
    FROM standard_lines l
    WHERE pchc IS NOT NULL AND in_market AND in_cities
    WINDOW outlet AS (
        PARTITION BY pchc ORDER BY ym, l.province, l.city, l.district
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT yr, ym, qtr, province, city, district, pchc, pack_id,
       if(abs(sum(units)) >= 1e-9, sum(units), 0) AS units, if(abs(sum(sales)) >= 1e-9, sum(sales), 0) AS sales
FROM placed
GROUP BY ALL
