WITH grid AS (
    SELECT
        cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(
            0, date_diff('month', min(order_date), (SELECT max(order_date) FROM delivered))
        ))::INT AS month_index
    FROM cohort_lines
    GROUP BY cohort_month
)
SELECT
    cohort_month, month_index, cohort_size, coalesce(sum(sales), 0)::DECIMAL(22, 2) AS revenue,
    (sum(sum(sales)) OVER life)::DECIMAL(22, 2) AS cumulative_revenue,
    (sum(sum(gain)) OVER life)::DECIMAL(22, 2) AS cumulative_profit,
    round(((cumulative_revenue * 1000)::BIGINT // cohort_size) * 0.001, 2)::DOUBLE
        AS revenue_per_buyer
FROM grid LEFT JOIN cohort_lines USING (cohort_month, month_index)
GROUP BY cohort_month, month_index, cohort_size
WINDOW life AS (PARTITION BY cohort_month ORDER BY month_index)
