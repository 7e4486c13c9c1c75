-- Described rows after the three consistency steps.
WITH floored AS (
    SELECT * REPLACE (if(sales < 0, 0, sales) AS sales, if(units < 0, 0, units) AS units) FROM described_rows
), following_units AS (
    SELECT * REPLACE (CASE WHEN units = 0 THEN 0 WHEN units IS NOT NULL THEN sales END AS sales) FROM floored
)
SELECT * REPLACE (if(sales = 0, 0, units) AS units) FROM following_units
