WITH snapshots AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(order_date)), DATE '2026-06-30', INTERVAL 1 MONTH))) AS period_end
    FROM delivered
)
SELECT
    customer_id, period_end, (period_end - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS frequency, sum(sales)::DECIMAL(22, 2) AS monetary
FROM delivered JOIN snapshots ON order_date <= period_end
GROUP BY customer_id, period_end
