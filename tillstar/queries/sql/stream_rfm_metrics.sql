SELECT
    customer_id, min(order_month) AS cohort_month, max(order_date) AS last_order_date,
    (DATE '2026-06-30' - last_order_date)::INT AS recency_days,
    count(DISTINCT order_id) AS frequency, sum(sales)::DECIMAL(22, 2) AS monetary
FROM delivered
GROUP BY customer_id
