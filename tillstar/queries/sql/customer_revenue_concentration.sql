SELECT
    customer_id, monetary, row_number() OVER best_first AS spend_rank,
    (sum(monetary) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue,
    100 * cumulative_revenue / nullif(sum(monetary) OVER (), 0) AS cumulative_share_pct
FROM rfm
WINDOW best_first AS (ORDER BY monetary DESC, customer_id)
