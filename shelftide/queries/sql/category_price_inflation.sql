WITH weeks AS (
    SELECT category_id, product_id, competitor_id, scraped_at::DATE - dayofweek(scraped_at)::INT AS week_start,
           avg(price) AS mean
    FROM price_history JOIN products ON products.id = product_id
    WHERE scraped_at IS NOT NULL AND price > 0
    GROUP BY ALL
), ratios AS (
    SELECT this.category_id, this.week_start, count(*) AS series_count, count(earlier.mean) AS matched_series,
           geomean(this.mean / earlier.mean) AS weekly_ratio
    FROM weeks this
    LEFT JOIN weeks earlier ON earlier.product_id = this.product_id AND earlier.competitor_id = this.competitor_id
                           AND earlier.week_start = this.week_start - 7
    GROUP BY this.category_id, this.week_start
)
SELECT *, 100 * product(coalesce(weekly_ratio, 1)) OVER (PARTITION BY category_id ORDER BY week_start) AS price_index
FROM ratios
