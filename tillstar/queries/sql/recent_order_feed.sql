SELECT
    row_number() OVER (ORDER BY order_date DESC, order_item_id)::INT AS position,
    order_item_id, order_id, city, category, sales_amount AS amount, channel
FROM slice_delivered
WHERE slice = 'All'
QUALIFY position <= 60
