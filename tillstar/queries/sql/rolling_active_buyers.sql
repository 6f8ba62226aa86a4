SELECT
    date_id AS day,
    count(DISTINCT customer_id) FILTER (date_id - order_date < 1) AS buyers_1d,
    count(DISTINCT customer_id) FILTER (date_id - order_date < 30) AS buyers_30d,
    count(DISTINCT customer_id) AS buyers_90d
FROM dim_date
LEFT JOIN (SELECT DISTINCT customer_id, order_date FROM delivered)
    ON order_date BETWEEN date_id - 89 AND date_id
WHERE date_id >= (SELECT min(order_date) FROM delivered)
    AND date_id <= (SELECT max(order_date) FROM delivered)
GROUP BY date_id
