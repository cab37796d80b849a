WITH claims AS (
    SELECT left(upper(source), 3) || '-' || source_id AS sku, source, ingest_seq
    FROM scraped_records
    WHERE source_id IS NOT NULL
    UNION
    SELECT p.sku, c.name, NULL FROM products p JOIN competitors c ON c.id = p.source_competitor_id
)
SELECT sku, list_sort(list(DISTINCT source)) AS sources, count(ingest_seq) AS record_count,
       (SELECT min(id) FROM products WHERE products.sku = claims.sku) AS product_id
FROM claims
GROUP BY sku
HAVING count(DISTINCT source) > 1
