SELECT * EXCLUDE (ingest_seq)
FROM (
    @stored_then_updates
)
QUALIFY row_number() OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at DESC, ingest_seq NULLS FIRST) = 1
