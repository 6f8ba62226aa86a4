WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
        AS gap
    FROM (SELECT DISTINCT customer_id, order_id, order_date FROM delivered)
)
SELECT
    customer_id, count(*) AS orders, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
    max(gap)::INT AS max_gap_days, (DATE '2026-06-30' - max(order_date))::INT AS recency_days,
    recency_days > max_gap_days AS overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
