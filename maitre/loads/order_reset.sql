-- The orders that the feed resets, with what they lose.
WITH numbered AS (
    SELECT DISTINCT ON (order_number) * FROM restaurant_order ORDER BY order_number, id
)
SELECT id AS order_id, order_number,
    (SELECT count(*) FROM order_items i WHERE i.order_id = o.id) AS lines_deleted,
    total_price AS old_total, 0::DECIMAL(10, 2) AS total_price
FROM numbered o
WHERE order_number IN (SELECT order_number FROM load_feed WHERE kind = 'order_reset')
