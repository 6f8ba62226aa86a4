SELECT 'fact_sales' AS table_name, 'fact' AS role, count(*) AS n_rows,
    coalesce(sum(sales), 0)::DECIMAL(22, 2) AS sales_total,
    coalesce(sum(gain), 0)::DECIMAL(22, 2) AS profit_total
FROM lines
UNION ALL SELECT 'dim_customers', 'dimension', count(*), NULL, NULL FROM dim_customers
UNION ALL SELECT 'dim_products', 'dimension', count(*), NULL, NULL FROM dim_products
UNION ALL SELECT 'dim_date', 'dimension', count(*), NULL, NULL FROM dim_date
UNION ALL SELECT 'dim_channel', 'dimension', count(*), NULL, NULL FROM dim_channel
