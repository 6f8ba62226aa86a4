WITH
sold AS (
    SELECT category, order_month, sum(sales) AS sales
    FROM delivered JOIN dim_products USING (product_id)
    GROUP BY ALL
),
frames AS (
    SELECT month, category,
        sum(if(order_month = month, sales, 0))::DECIMAL(22, 2) AS revenue,
        sum(sales)::DECIMAL(22, 2) AS cumulative_revenue
    FROM month_series JOIN sold ON order_month <= month
    GROUP BY ALL
)
SELECT month,
    row_number() OVER (
        PARTITION BY month ORDER BY cumulative_revenue DESC, category NULLS LAST
    )::INT AS position,
    category, revenue, cumulative_revenue
FROM frames
