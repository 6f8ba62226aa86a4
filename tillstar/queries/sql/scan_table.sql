SELECT order_item_id, order_id, customer_id, order_date, sales_amount
FROM delivered
WHERE order_date BETWEEN '2025-10-01' AND '2025-11-30'
