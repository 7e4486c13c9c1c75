-- Prices that moved by more than a fifth since the quarter before.
WITH prices AS (
    SELECT city, pack_id, qtr, qtr[1:4]::INT * 4 + qtr[6]::INT AS n, sum(sales) / sum(units) AS price
    FROM market_delivery
    WHERE sales > 0 AND units > 0 AND isfinite(sales) AND isfinite(units) AND regexp_full_match(qtr, '[0-9]{4}Q[1-4]')
    GROUP BY ALL
)
SELECT p.city, p.pack_id, p.qtr, p.price, b.price AS previous_price, p.price / b.price - 1 AS price_change
FROM prices p
JOIN prices b ON b.n = p.n - 1 AND p.city IS NOT DISTINCT FROM b.city
    AND p.pack_id IS NOT DISTINCT FROM b.pack_id
WHERE abs(p.price / b.price - 1) > 0.2
