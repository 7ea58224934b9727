-- Each order's line count and total once every line has arrived.
SELECT order_id, count(*) AS line_count,
    coalesce(sum(quantity * item_price::DECIMAL(28, 2)), 0) AS total
FROM order_items WHERE order_id IS NOT NULL
GROUP BY order_id
