SELECT u.ingest_seq, u.product_id, u.competitor_id, u.scraped_at, u.price,
       h.price AS last_price, h.in_stock AS last_in_stock, h.scraped_at AS last_scraped_at
FROM (SELECT DISTINCT * FROM price_updates) u
ASOF LEFT JOIN price_history h
    ON u.product_id = h.product_id AND u.competitor_id = h.competitor_id AND u.scraped_at > h.scraped_at
