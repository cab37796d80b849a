SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position, * EXCLUDE (id)
FROM price_alerts
