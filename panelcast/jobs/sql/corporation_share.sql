-- Each owner's sales, share and rank.
SELECT *, if(sum(sales) OVER market > 1e-6, sales / sum(sales) OVER market, NULL) AS share,
       rank() OVER (market ORDER BY round(sales, 4) DESC)::INT AS sales_rank
FROM (SELECT mkt, city, qtr, corp_desc, sum(if(isfinite(sales), sales, 0)) AS sales FROM market_delivery GROUP BY ALL)
WINDOW market AS (PARTITION BY mkt, city, qtr)
