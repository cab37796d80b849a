SELECT id, row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC) AS position, * EXCLUDE (id)
FROM scrape_runs
