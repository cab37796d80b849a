WITH arrivals AS (
    @stored_then_updates
), observations AS (
    @accepted_arrivals
)
FROM (
    @observation_alerts
)
