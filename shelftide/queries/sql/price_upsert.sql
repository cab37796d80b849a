WITH merged AS (
    SELECT product_id, competitor_id, scraped_at, arg_max(price, ingest_seq) AS price,
           arg_min(currency, ingest_seq) AS currency, arg_max(in_stock, ingest_seq) AS in_stock
    FROM (
        @valid_price_updates
    )
    GROUP BY ALL
)
SELECT product_id, competitor_id, scraped_at, h.id AS stored_id, merged.price,
       if(h.id IS NULL, merged.currency, h.currency) AS currency, merged.in_stock
FROM merged LEFT JOIN price_history h USING (product_id, competitor_id, scraped_at)
