WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, alert_type ORDER BY created_at, id) AS turn
    FROM price_alerts WHERE created_at IS NOT NULL AND alert_type IS NOT NULL
), walk AS (
    SELECT product_id, alert_type, turn, created_at, new_price, id AS alert_id, created_at AS sent_at
    FROM numbered WHERE turn = 1
    UNION ALL
    SELECT n.product_id, n.alert_type, n.turn, n.created_at, n.new_price,
           if(n.created_at >= sent_at + INTERVAL 24 HOUR, n.id, alert_id),
           if(n.created_at >= sent_at + INTERVAL 24 HOUR, n.created_at, sent_at)
    FROM walk JOIN numbered n
      ON n.product_id = walk.product_id AND n.alert_type = walk.alert_type AND n.turn = walk.turn + 1
)
SELECT alert_id, product_id, alert_type, sent_at AS created_at, count(*) AS alert_count,
       max(walk.created_at) AS last_alert_at, last(new_price ORDER BY turn) AS last_price
FROM walk GROUP BY alert_id, product_id, alert_type, sent_at
