WITH calendar AS (
    SELECT product_id, competitor_id, DATE '2024-03-31' - unnest(range(31))::INT AS calendar_date
    FROM (SELECT DISTINCT product_id, competitor_id FROM price_history WHERE scraped_at IS NOT NULL)
), counts AS (
    SELECT product_id, competitor_id, scraped_at::DATE AS calendar_date, count(*) AS observations
    FROM price_history
    GROUP BY ALL
)
SELECT c.product_id, c.competitor_id, c.calendar_date, coalesce(observations, 0) AS observation_count,
       h.price, h.in_stock, h.scraped_at AS observed_at
FROM calendar c
LEFT JOIN counts USING (product_id, competitor_id, calendar_date)
ASOF LEFT JOIN price_history h
    ON c.product_id = h.product_id AND c.competitor_id = h.competitor_id
    AND (c.calendar_date + 1)::TIMESTAMP > h.scraped_at
