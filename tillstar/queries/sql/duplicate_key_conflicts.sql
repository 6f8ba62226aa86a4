WITH records (table_name, row_no, f) AS (
    SELECT 'customers_raw', row_no, [customer_id, first_name, last_name, email, gender,
        birth_year::TEXT, city, state, region, signup_date] FROM customers_raw
    UNION ALL SELECT 'products_raw', row_no, [product_id, product_name, category, sub_category,
        brand, unit_price::TEXT, cost_price::TEXT, launch_date] FROM products_raw
    UNION ALL SELECT 'orders_raw', row_no, [order_id, customer_id, order_date, channel,
        payment_method, order_status, shipping_cost::TEXT] FROM orders_raw
    UNION ALL SELECT 'order_items_raw', row_no, [order_item_id, order_id, product_id,
        quantity::TEXT, discount_pct::TEXT, unit_price_at_sale::TEXT] FROM order_items_raw
),
ids AS (
    SELECT table_name, f[1] AS record_id, count(*) AS n_rows, min(row_no) AS kept_row_no,
        list(DISTINCT f) AS versions
    FROM records
    GROUP BY ALL
)
SELECT
    table_name, record_id, n_rows, len(versions) AS n_versions, kept_row_no,
    array_to_string(list_filter(string_split(header, ','), lambda field, i: list_bool_or(
        list_transform(versions, lambda other: other[i] IS DISTINCT FROM versions[1][i])
    )), ',') AS differing_columns
FROM ids JOIN csv_layouts ON table_name = export_name || '_raw'
WHERE len(versions) > 1
