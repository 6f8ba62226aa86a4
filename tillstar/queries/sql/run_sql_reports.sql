WITH report_rows (report, amount) AS (
    SELECT 'monthly_revenue', sum(sales) FROM delivered GROUP BY order_month
    UNION ALL SELECT 'yoy_revenue_growth', sum(sales) FROM delivered GROUP BY year(order_date)
    UNION ALL (
        SELECT 'top_products', sum(sales) FROM delivered GROUP BY product_id
        ORDER BY 2 DESC LIMIT 10
    )
    UNION ALL SELECT 'category_profitability', sum(sales)
        FROM delivered JOIN dim_products USING (product_id) GROUP BY category
    UNION ALL SELECT 'channel_performance', sum(sales) FROM delivered GROUP BY channel
    UNION ALL SELECT 'rfm_segments_ntile', monetary FROM rfm
    UNION ALL SELECT 'cohort_activity', count(DISTINCT customer_id)
        FROM cohort_lines GROUP BY cohort_month, month_index
    UNION ALL SELECT 'repeat_purchase_rate', count(*) FROM rfm WHERE frequency > 1
    UNION ALL SELECT 'regional_sales', sum(sales)
        FROM delivered JOIN dim_customers USING (customer_id) GROUP BY region
    UNION ALL SELECT 'return_rate_by_category', count(*) FILTER (order_status = 'Returned')
        FROM lines JOIN dim_products USING (product_id) GROUP BY category
    UNION ALL SELECT 'quarterly_aov',
        round((sum(sales) / count(DISTINCT order_id))::DECIMAL(30, 9), 2)::DOUBLE
        FROM delivered GROUP BY date_trunc('quarter', order_date)
)
SELECT report, count(amount) AS n_rows,
    coalesce(sum(amount::DECIMAL(22, 2)), 0)::DOUBLE AS total
FROM unnest([
    'monthly_revenue', 'yoy_revenue_growth', 'top_products', 'category_profitability',
    'channel_performance', 'rfm_segments_ntile', 'cohort_activity', 'repeat_purchase_rate',
    'regional_sales', 'return_rate_by_category', 'quarterly_aov'
]) reports (report)
LEFT JOIN report_rows USING (report)
GROUP BY report
