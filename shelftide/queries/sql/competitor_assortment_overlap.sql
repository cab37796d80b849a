WITH offers AS (
    SELECT product_id, competitor_id, last(price ORDER BY scraped_at, id) AS price,
           count(*) OVER (PARTITION BY competitor_id) AS carried
    FROM price_history
    WHERE scraped_at IS NOT NULL AND price_history.price > 0
    GROUP BY product_id, competitor_id
)
SELECT own.competitor_id, rival.competitor_id AS rival_id, count(*) AS shared_products,
       count(*) FILTER (own.price < rival.price) AS cheaper_products,
       count(*) FILTER (own.price = rival.price) AS tied_products,
       count(*) FILTER (own.price > rival.price) AS dearer_products,
       max(rival.carried) - count(*) AS rival_only_products, count(*) / max(own.carried) AS overlap_share
FROM offers own JOIN offers rival ON own.product_id = rival.product_id AND own.competitor_id != rival.competitor_id
GROUP BY own.competitor_id, rival.competitor_id
