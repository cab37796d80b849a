WITH observations AS (FROM price_history)
FROM (
    @observation_alerts
)
