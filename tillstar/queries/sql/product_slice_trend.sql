WITH chosen AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS first_month
    FROM delivered
    WHERE product_id IN (
        SELECT product_id FROM dim_products
        WHERE category IN ('Computing', 'Sound & Vision', 'Wardrobe')
            AND brand IN ('Yaebre Works', 'Draedrorix', 'Tujerix', 'Bebrerix')
    )
),
months AS (
    SELECT strftime(first_day, '%Y-%m') AS month,
        strftime(first_day - INTERVAL 1 YEAR, '%Y-%m') AS year_ago
    FROM generate_series(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH) series (first_day)
)
SELECT
    month,
    sum(if(order_month = month, sales, 0))::DECIMAL(22, 2) AS revenue,
    sum(if(order_month = month, gain, 0))::DECIMAL(22, 2) AS profit,
    count(DISTINCT order_id) FILTER (order_month = month) AS orders,
    count(DISTINCT customer_id) FILTER (first_month = month) AS new_customers,
    count(DISTINCT customer_id) FILTER (order_month = month AND first_month < month)
        AS returning_customers,
    sum(if(order_month[:4] = month[:4], sales, 0))::DECIMAL(22, 2) AS ytd_revenue,
    sum(if(order_month = year_ago, sales, 0))::DECIMAL(22, 2) AS last_year_revenue
FROM months LEFT JOIN chosen ON order_month <= month
GROUP BY month
