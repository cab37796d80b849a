WITH observations AS (FROM price_history), drops AS (
    SELECT product_id, competitor_id, scraped_at AS dropped_at, old_price, price AS new_price,
           (SELECT min(h.scraped_at) FROM price_history h
            WHERE h.product_id = d.product_id AND h.competitor_id = d.competitor_id
              AND h.scraped_at > d.scraped_at AND h.price >= d.old_price) AS recovered_at
    FROM (
        @observation_pairs
    ) d
    WHERE pct_change <= -5
)
SELECT drops.*, min(price) AS lowest_price, count(*) AS low_observations
FROM drops JOIN price_history USING (product_id, competitor_id)
WHERE scraped_at >= dropped_at AND scraped_at < coalesce(recovered_at, 'infinity')
GROUP BY ALL
