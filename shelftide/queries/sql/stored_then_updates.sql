-- The newest stored row of each series, which has no ingest_seq, and the updates.
FROM (
    @latest_prices
)
UNION ALL BY NAME
FROM (
    @complete_price_updates
)
