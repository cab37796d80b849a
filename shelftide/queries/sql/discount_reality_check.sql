WITH priced AS (
    SELECT *, row_number() OVER series AS turn, lag(price) OVER series AS old_price,
           min(price) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_low
    FROM price_history WHERE scraped_at IS NOT NULL AND price > 0
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id)
), lows AS (
    SELECT d.id, d.product_id, d.competitor_id, d.scraped_at, d.price, d.old_price,
           least(min(e.price) FILTER (e.scraped_at > d.scraped_at - INTERVAL 720 HOUR),
                 arg_max(e.price, e.turn) FILTER (e.scraped_at <= d.scraped_at - INTERVAL 720 HOUR)) AS recent_low,
           d.earlier_low
    FROM priced d JOIN priced e ON e.product_id = d.product_id AND e.competitor_id = d.competitor_id AND e.turn < d.turn
    WHERE printf('%.2f', (d.price::DOUBLE - d.old_price::DOUBLE) / d.old_price::DOUBLE * 100)::DECIMAL(18, 2) <= -5
    GROUP BY ALL
)
SELECT *,
       CASE WHEN price < earlier_low THEN 'record_low' WHEN price < recent_low THEN 'recent_low' ELSE 'no_low'
       END AS verdict,
       (recent_low - price) / recent_low * 100 AS real_discount_pct
FROM lows
