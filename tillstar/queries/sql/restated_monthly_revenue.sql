WITH reported AS (
    SELECT order_month AS month, count(DISTINCT order_id) AS n, sum(sales) AS sales
    FROM delivered GROUP BY month
),
restated AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS n,
        sum(sales_amount) AS sales
    FROM priced_items JOIN corrected_headers USING (order_id)
    WHERE order_date IS NOT NULL AND order_status = 'Delivered'
    GROUP BY month
)
SELECT
    month, coalesce(reported.n, 0) AS orders_before, coalesce(restated.n, 0) AS orders_after,
    coalesce(reported.sales, 0)::DECIMAL(22, 2) AS revenue_before,
    coalesce(restated.sales, 0)::DECIMAL(22, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(22, 2) AS revenue_change
FROM reported FULL JOIN restated USING (month)
