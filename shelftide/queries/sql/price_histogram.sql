WITH cents AS (
    SELECT (price * 100)::BIGINT AS amount, min(amount) OVER () AS lo, max(amount) OVER () AS hi FROM price_history
), bins AS (
    SELECT unnest(range(1, if(lo = hi, 2, 31))) AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM cents)
), counts AS (
    SELECT if(lo = hi, 1, least(30, 1 + (amount - lo) * 30 // (hi - lo))) AS bin, count(*) AS observations
    FROM cents
    GROUP BY ALL
)
SELECT bin::INT AS bin, (lo + (bin - 1) * (hi - lo) / 30) / 100 AS bin_start,
       (lo + bin * (hi - lo) / 30) / 100 AS bin_end, coalesce(observations, 0) AS observation_count
FROM bins LEFT JOIN counts USING (bin)
