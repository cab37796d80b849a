-- The price updates that have a key and a price, copies once, with their defaults.
SELECT DISTINCT product_id, competitor_id, scraped_at, ingest_seq, price,
       coalesce(currency, 'USD') AS currency, coalesce(in_stock, true) AS in_stock
FROM price_updates
WHERE product_id IS NOT NULL AND competitor_id IS NOT NULL AND price IS NOT NULL AND scraped_at IS NOT NULL
