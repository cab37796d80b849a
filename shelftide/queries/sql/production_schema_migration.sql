-- "own" is the reason that a row gives by itself, before duplicates are sought among the rows without one.
WITH judged_names AS (
    SELECT 'competitors' AS table_name, id, name,
           if(length(name) > 100 OR length(base_url) > 255, 'too_long', NULL) AS own
    FROM competitors
    UNION ALL
    SELECT 'categories', id, name, if(length(name) > 100, 'too_long', NULL) FROM categories
    UNION ALL
    SELECT 'products', id, sku,
           CASE WHEN length(sku) > 100 OR length(name) > 255 THEN 'too_long'
                WHEN NOT json_valid(attributes)
                  OR regexp_matches(regexp_replace(attributes, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
                THEN 'bad_json' END
    FROM products
), named AS (
    SELECT table_name, id,
           coalesce(own, if(id > min(id) OVER (PARTITION BY table_name, own, rtrim(strip_accents(lower(name)), ' ')),
                            'duplicate', NULL)) AS reason
    FROM judged_names
), parents AS (
    SELECT table_name AS parent, id AS parent_id,
           row_number() OVER (PARTITION BY table_name ORDER BY id)::INTEGER AS new
    FROM named WHERE reason IS NULL
), judged_prices AS (
    SELECT *, CASE WHEN length(currency) > 3 THEN 'too_long'
                   WHEN product_id NOT IN (SELECT parent_id FROM parents WHERE parent = 'products')
                     OR competitor_id NOT IN (SELECT parent_id FROM parents WHERE parent = 'competitors')
                   THEN 'no_parent' END AS own
    FROM price_history
), everything AS (
    SELECT table_name, named.id, reason, NULL AS product_id, category_id, source_competitor_id AS competitor_id
    FROM named LEFT JOIN products ON table_name = 'products' AND products.id = named.id
    UNION ALL
    SELECT 'price_history', id,
           coalesce(own, if(scraped_at IS NOT NULL
                            AND id > min(id) OVER (PARTITION BY own, product_id, competitor_id, scraped_at),
                            'duplicate', NULL)),
           product_id, NULL, competitor_id
    FROM judged_prices
    UNION ALL
    SELECT 'price_alerts', id,
           CASE WHEN coalesce(alert_type, '') NOT IN ('price_drop', 'price_increase', 'back_in_stock', 'out_of_stock')
                THEN 'bad_enum'
                WHEN abs(pct_change) > 999.99 THEN 'out_of_range'
                WHEN product_id NOT IN (SELECT parent_id FROM parents WHERE parent = 'products') THEN 'no_parent' END,
           product_id, NULL, NULL
    FROM price_alerts
    UNION ALL
    SELECT 'scrape_runs', id,
           CASE WHEN strlen(error_message) > 65535 THEN 'too_long'
                WHEN coalesce(status, '') NOT IN ('running', 'completed', 'failed') THEN 'bad_enum' END,
           NULL, NULL, competitor_id
    FROM scrape_runs
)
SELECT table_name, id AS old_id, reason,
       if(reason IS NULL, row_number() OVER (PARTITION BY table_name, reason ORDER BY id), NULL)::INTEGER AS new_id,
       product.new AS product_id, category.new AS category_id, competitor.new AS competitor_id
FROM everything
LEFT JOIN parents product ON product.parent = 'products' AND product.parent_id = if(reason IS NULL, product_id, NULL)
LEFT JOIN parents category
  ON category.parent = 'categories' AND category.parent_id = if(reason IS NULL, category_id, NULL)
LEFT JOIN parents competitor
  ON competitor.parent = 'competitors' AND competitor.parent_id = if(reason IS NULL, competitor_id, NULL)
