WITH active AS (
    SELECT DISTINCT competitor_id, scraped_at::DATE AS day FROM price_history WHERE scraped_at IS NOT NULL
), paired AS (
    SELECT *, lead(scraped_at) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id) AS next_at
    FROM price_history WHERE scraped_at IS NOT NULL
), counted AS (
    SELECT *, (SELECT count(*) FROM active
               WHERE active.competitor_id = paired.competitor_id
                 AND day > scraped_at::DATE AND day < coalesce(next_at::DATE, 'infinity')) AS missed
    FROM paired
), gaps AS (
    SELECT *, lag(missed) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id) AS missed_before
    FROM counted
)
SELECT id, if(missed_before IS NULL, 'listed', 'relisted') AS event, product_id, competitor_id, scraped_at, price,
       missed_before AS missed_days
FROM gaps WHERE missed_before IS NULL OR missed_before >= 10
UNION ALL
SELECT id, 'delisted', product_id, competitor_id, scraped_at, price, missed FROM gaps WHERE missed >= 10
