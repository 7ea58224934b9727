-- Orders with a line or a total beyond the money type.
SELECT order_id, sum(amount) AS exact_total, abs(sum(amount)) <= 99999999.99 AS total_fits,
    count(*) FILTER (abs(amount) > 99999999.99) AS oversized_lines
FROM (SELECT order_id, quantity * item_price::DECIMAL(28, 2) AS amount FROM order_items)
WHERE order_id IS NOT NULL AND amount IS NOT NULL
GROUP BY order_id HAVING NOT total_fits OR oversized_lines > 0
