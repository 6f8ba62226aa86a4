SELECT min(order_date) AS first_date, max(order_date) AS last_date,
    first_date || ' to ' || last_date AS date_range
FROM fact_sales
