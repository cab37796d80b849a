SELECT a.created_at::DATE AS alert_date, c.name AS category_name, alert_type, count(*) AS alert_count,
       min(pct_change) AS lowest_pct, max(pct_change) AS highest_pct
FROM price_alerts a
LEFT JOIN products p ON p.id = a.product_id
LEFT JOIN categories c ON c.id = p.category_id
GROUP BY ALL
