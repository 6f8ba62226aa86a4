WITH null_counts (table_name, column_name, violations) AS (
    SELECT 'dim_customers', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (customer_id, email, gender, age)))
        FROM dim_customers
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_products', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (product_id))) FROM dim_products
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_date', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (date_id))) FROM dim_date
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_channel', 'channel_name', count(*) - count(channel_name) FROM dim_channel
    UNION ALL SELECT 'fact_sales', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (fact_id))) FROM fact_sales
    ) ON COLUMNS(*))
)
SELECT table_name, column_name, 'not_null' AS rule, violations FROM null_counts
UNION ALL SELECT 'dim_customers', 'customer_id', 'primary_key',
    count(*) - count(DISTINCT customer_id) FROM dim_customers
UNION ALL SELECT 'dim_products', 'product_id', 'primary_key',
    count(*) - count(DISTINCT product_id) FROM dim_products
UNION ALL SELECT 'dim_date', 'date_id', 'primary_key',
    count(*) - count(DISTINCT date_id) FROM dim_date
UNION ALL SELECT 'dim_channel', 'channel_id', 'primary_key',
    count(*) - count(DISTINCT channel_id) FROM dim_channel
UNION ALL SELECT 'fact_sales', 'fact_id', 'primary_key',
    count(*) - count(DISTINCT fact_id) FROM fact_sales
UNION ALL SELECT 'dim_channel', 'channel_name', 'unique',
    count(channel_name) - count(DISTINCT channel_name) FROM dim_channel
UNION ALL SELECT 'fact_sales', 'order_item_id', 'unique',
    count(order_item_id) - count(DISTINCT order_item_id) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'customer_id', 'foreign_key', count(customer_id)
    FROM fact_sales ANTI JOIN dim_customers USING (customer_id)
UNION ALL SELECT 'fact_sales', 'product_id', 'foreign_key', count(product_id)
    FROM fact_sales ANTI JOIN dim_products USING (product_id)
UNION ALL SELECT 'fact_sales', 'order_date', 'foreign_key', count(order_date)
    FROM fact_sales ANTI JOIN dim_date ON date_id = order_date
UNION ALL SELECT 'fact_sales', 'channel', 'foreign_key', count(channel)
    FROM fact_sales ANTI JOIN dim_channel ON channel_name = channel
