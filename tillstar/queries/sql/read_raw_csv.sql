WITH good AS (SELECT * FROM csv_records WHERE reason IS NULL)
SELECT row_no, export_name, f[1] AS customer_id, f[2] AS first_name, f[3] AS last_name,
    f[4] AS email, f[5] AS gender, f[6]::DOUBLE::INT AS birth_year, f[7] AS city, f[8] AS state,
    f[9] AS region, f[10] AS signup_date
FROM good WHERE export_name = 'customers'
UNION ALL BY NAME
SELECT row_no, export_name, f[1] AS product_id, f[2] AS product_name, f[3] AS category,
    f[4] AS sub_category, f[5] AS brand, f[6]::DECIMAL(12, 2) AS unit_price,
    f[7]::DECIMAL(12, 2) AS cost_price, f[8] AS launch_date
FROM good WHERE export_name = 'products'
UNION ALL BY NAME
SELECT row_no, export_name, f[1] AS order_id, f[2] AS customer_id, f[3] AS order_date,
    f[4] AS channel, f[5] AS payment_method, f[6] AS order_status,
    f[7]::DECIMAL(12, 2) AS shipping_cost
FROM good WHERE export_name = 'orders'
UNION ALL BY NAME
SELECT row_no, export_name, f[1] AS order_item_id, f[2] AS order_id, f[3] AS product_id,
    f[4]::DOUBLE::INT AS quantity, f[5]::DECIMAL(5, 2) AS discount_pct,
    f[6]::DECIMAL(12, 2) AS unit_price_at_sale
FROM good WHERE export_name = 'order_items'
