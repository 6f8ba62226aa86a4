WITH cells AS (
    SELECT cohort_month, month_index, count(DISTINCT customer_id) AS active
    FROM cohort_lines JOIN dim_customers USING (customer_id)
    GROUP BY ALL
),
first_cohorts AS (
    SELECT cohort_month, active AS cohort_size FROM cells WHERE month_index = 0 ORDER BY 1 LIMIT 10
),
first_offsets AS (SELECT DISTINCT month_index FROM cells ORDER BY 1 LIMIT 10),
grid AS (
    SELECT *, unnest((SELECT list(month_index) FROM first_offsets)) AS month_index
    FROM first_cohorts
)
SELECT
    cohort_month, month_index, cohort_size,
    round((100 * coalesce(active, 0) / cohort_size)::DECIMAL(30, 9), 1)::DOUBLE AS retention_pct
FROM grid LEFT JOIN cells USING (cohort_month, month_index)
