WITH requested AS (
    SELECT name, last(base_url ORDER BY request_id) AS base_url, arg_min(requested_at, request_id) AS requested_at
    FROM admin_requests
    WHERE request_type = 'upsert_competitor' AND name IS NOT NULL
    GROUP BY name
)
SELECT coalesce(c.name, r.name) AS name, c.id AS stored_id,
       if(r.name IS NULL, c.base_url, r.base_url) AS base_url,
       if(c.id IS NULL, r.requested_at, c.created_at) AS created_at
FROM competitors c FULL JOIN requested r ON r.name = c.name
