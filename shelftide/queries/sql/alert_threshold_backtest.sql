WITH observations AS (FROM price_history), settings AS (
    SELECT alert_type, sign, unnest([1, 2, 5, 10, 20, 50]) AS threshold_pct
    FROM (VALUES ('price_drop', -1), ('price_increase', 1)) AS kinds(alert_type, sign)
)
SELECT alert_type, threshold_pct, count(product_id) AS alert_count, count(DISTINCT product_id) AS product_count
FROM settings LEFT JOIN (
    @observation_pairs
) ON sign * pct_change >= threshold_pct
GROUP BY ALL
