SELECT region, sum(sales)::DECIMAL(22, 2) AS revenue
FROM delivered JOIN dim_customers USING (customer_id)
GROUP BY region
