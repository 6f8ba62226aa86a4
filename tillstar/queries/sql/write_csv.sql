SELECT * REPLACE (
    nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category, nullif(brand, '') AS brand
)
FROM dim_products
