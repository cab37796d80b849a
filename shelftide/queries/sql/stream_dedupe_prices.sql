FROM (
    @complete_price_updates
)
QUALIFY row_number() OVER (PARTITION BY product_id, competitor_id, scraped_at ORDER BY ingest_seq) = 1
