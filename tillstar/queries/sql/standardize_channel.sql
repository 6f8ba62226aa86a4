SELECT order_id, k.channel AS exported, h.channel, channel_id IS NOT NULL AS known_channel
FROM kept_orders k
JOIN headers h USING (order_id)
LEFT JOIN dim_channel ON channel_name = h.channel
