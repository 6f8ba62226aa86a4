SELECT 'fact_sales' AS table_name, 'fact' AS role, count(*) AS n_rows FROM fact_sales
UNION ALL SELECT 'dim_customers', 'dimension', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', 'dimension', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', 'dimension', count(*) FROM dim_date
UNION ALL SELECT 'dim_channel', 'dimension', count(*) FROM dim_channel
