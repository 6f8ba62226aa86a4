SELECT
    CASE
        WHEN age >= 55 THEN '55+' WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
        WHEN age >= 25 THEN '25-34' WHEN age < 25 THEN 'Under 25' ELSE 'Unknown'
    END AS age_band,
    gender, count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
    sum(sales)::DECIMAL(22, 2) AS revenue
FROM delivered JOIN dim_customers USING (customer_id)
GROUP BY age_band, gender
