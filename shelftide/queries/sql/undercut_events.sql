WITH priced AS (
    SELECT product_id, competitor_id, scraped_at, price,
           lag(price) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at) AS previous_price
    FROM price_history
    WHERE scraped_at IS NOT NULL AND price > 0
), rivalries AS (
    SELECT priced.*, rival
    FROM priced JOIN (SELECT DISTINCT product_id, competitor_id AS rival FROM priced) USING (product_id)
    WHERE rival <> competitor_id
)
SELECT own.* EXCLUDE (rival), standing.price AS rival_price, rival AS rival_competitor_id
FROM rivalries own
ASOF JOIN priced standing
    ON own.product_id = standing.product_id AND own.rival = standing.competitor_id
    AND own.scraped_at > standing.scraped_at
QUALIFY row_number() OVER (PARTITION BY own.product_id, own.competitor_id, own.scraped_at
                           ORDER BY standing.price, rival) = 1
    AND own.price < standing.price AND standing.price <= own.previous_price
