SELECT
    order_month AS month,
    count(DISTINCT customer_id) FILTER (order_month = cohort_month) AS new_customers,
    count(DISTINCT customer_id) FILTER (order_month > cohort_month) AS returning_customers
FROM cohort_lines
GROUP BY order_month
