SELECT region, state, city,
    CASE grouping(region, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'shop'
    END AS level,
    count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
    sum(sales)::DECIMAL(22, 2) AS revenue
FROM delivered JOIN dim_customers USING (customer_id)
GROUP BY ROLLUP (region, state, city)
HAVING count(*) > 0
