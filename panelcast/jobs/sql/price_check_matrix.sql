-- The distinct whole prices per city, pack and quarter.
WITH cells AS (
    SELECT city, pack_id, qtr,
           list_sort(list_distinct(list(round_even(nullif(sales / if(units = 0, 0, units), 'NaN'), 0)))) AS prices
    FROM market_delivery GROUP BY ALL
)
SELECT city, pack_id,
       first(prices) FILTER (qtr = '2018Q1') AS y2018q1,
       first(prices) FILTER (qtr = '2018Q2') AS y2018q2,
       first(prices) FILTER (qtr = '2018Q3') AS y2018q3,
       first(prices) FILTER (qtr = '2018Q4') AS y2018q4,
       first(prices) FILTER (qtr = '2019Q1') AS y2019q1,
       first(prices) FILTER (qtr = '2019Q2') AS y2019q2,
       first(prices) FILTER (qtr = '2019Q3') AS y2019q3,
       first(prices) FILTER (qtr = '2019Q4') AS y2019q4,
       first(prices) FILTER (qtr = '2020Q1') AS y2020q1,
       first(prices) FILTER (qtr = '2020Q2') AS y2020q2
FROM cells
GROUP BY ALL
