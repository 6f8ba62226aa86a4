SELECT order_item_id, sales_amount, cost_amount, profit_amount FROM priced_items
