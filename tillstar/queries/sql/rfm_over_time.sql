WITH snapshots AS (
    SELECT least(make_date(year, 12, 31), DATE '2026-06-30') AS period_end
    FROM range(1, 2027) years (year)
)
SELECT
    customer_id, period_end, (period_end - max(order_date))::INT AS recency_days,
    count(DISTINCT order_id) AS frequency, sum(sales)::DECIMAL(22, 2) AS monetary
FROM delivered JOIN snapshots ON order_date <= period_end
GROUP BY customer_id, period_end
