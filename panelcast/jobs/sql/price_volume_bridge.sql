-- The change on the year before, split into volume, price, launches, withdrawals and sales without a price.
WITH figures AS (
    SELECT *, coalesce(sales > 0 AND units > 0 AND isfinite(sales) AND isfinite(units), false) AS has_price
    FROM delivery_upsert d
    WHERE prod_desc_en <> 'KELVO MIRAD' AND regexp_full_match(qtr, '[0-9]{4}Q[1-4]')
        AND (qtr < '2020Q1' OR EXISTS (FROM market_summary s WHERE s.mkt = d.mkt AND s.qtr = d.qtr))
), later AS (
    SELECT mkt, city, pack_id, qtr, nullif(sum(sales) FILTER (isfinite(sales)), 0) AS money,
           sum(units) FILTER (has_price) AS volume, sum(sales) FILTER (has_price) / volume AS price,
           coalesce(sum(sales) FILTER (isfinite(sales) AND NOT has_price), 0) AS unpriced
    FROM figures
    GROUP BY mkt, city, pack_id, qtr
), earlier AS (
    SELECT * REPLACE (printf('%04d%s', qtr[1:4]::INT + 1, qtr[5:]) AS qtr) FROM later
), cities AS (
    SELECT coalesce(a.mkt, b.mkt) AS mkt, coalesce(a.city, b.city) AS city, coalesce(a.qtr, b.qtr) AS qtr,
           coalesce(sum(b.money), 0) AS year_ago_sales,
           coalesce(sum((a.volume - b.volume) * b.price) FILTER (a.money + b.money IS NOT NULL), 0) AS volume_effect,
           coalesce(sum((a.price - b.price) * a.volume) FILTER (a.money + b.money IS NOT NULL), 0) AS price_effect,
           coalesce(sum(a.money) FILTER (b.money IS NULL), 0) AS launches,
           coalesce(sum(-b.money) FILTER (a.money IS NULL), 0) AS withdrawals,
           coalesce(sum(
               if(a.price + b.price + a.money + b.money IS NULL, a.money - b.money, a.unpriced - b.unpriced)
           ), 0) AS unpriced_change,
           coalesce(sum(a.money), 0) AS sales, coalesce(sum(a.unpriced), 0) AS unpriced_sales
    FROM later a
    FULL JOIN earlier b ON a.mkt = b.mkt AND a.qtr = b.qtr
        AND a.city IS NOT DISTINCT FROM b.city
        AND a.pack_id IS NOT DISTINCT FROM b.pack_id
    GROUP BY ALL
)
FROM cities SEMI JOIN later USING (mkt, qtr) SEMI JOIN earlier USING (mkt, qtr)
