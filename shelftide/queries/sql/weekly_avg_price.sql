SELECT product_id, strftime(scrape_date - dayofweek(scrape_date)::INT, '%Y%U')::INT AS scrape_week,
       avg(avg_price) AS avg_weekly_price
FROM (
    @daily_avg_price
)
GROUP BY ALL
