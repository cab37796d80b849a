FROM (
    @valid_price_updates
)
ANTI JOIN price_history USING (product_id, competitor_id, scraped_at)
QUALIFY row_number() OVER (PARTITION BY product_id, competitor_id, scraped_at ORDER BY ingest_seq) = 1
