WITH signed_up AS (
    SELECT strftime(signup_date, '%Y-%m') AS signup_month, month_index, customer_id
    FROM cohort_lines JOIN dim_customers USING (customer_id)
),
sizes AS (SELECT signup_month, count(DISTINCT customer_id) AS cohort_size
    FROM signed_up GROUP BY ALL)
SELECT
    signup_month, month_index, count(DISTINCT customer_id) AS active_customers, cohort_size,
    100 * active_customers / cohort_size AS retention_pct
FROM signed_up JOIN sizes USING (signup_month)
GROUP BY signup_month, month_index, cohort_size
