WITH sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohort_lines GROUP BY ALL
)
SELECT
    cohort_month, month_index, count(DISTINCT customer_id) AS active_customers, cohort_size,
    100 * active_customers / cohort_size AS retention_pct
FROM cohort_lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_index, cohort_size
