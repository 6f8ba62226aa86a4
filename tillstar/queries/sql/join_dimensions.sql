SELECT
    order_item_id, order_id, customer_id, product_id, order_date, order_status,
    f.unit_price AS sale_price, sales_amount, profit_amount,
    product_name, category, brand, p.unit_price AS catalogue_price,
    city, region, year, quarter, is_weekend, is_festive_season
FROM fact_sales f
JOIN dim_products p USING (product_id)
JOIN dim_customers USING (customer_id)
JOIN dim_date ON date_id = order_date
