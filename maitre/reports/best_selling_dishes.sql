-- Each month's ten dishes with the highest revenue.
WITH monthly AS (
    SELECT date_trunc('month', o.order_time)::DATE AS month, i.menu_id, m.name,
        coalesce(sum(i.quantity), 0)::BIGINT AS portions,
        coalesce(sum(i.quantity * i.item_price::DECIMAL(28, 2)), 0) AS revenue
    FROM order_items i JOIN restaurant_order o ON o.id = i.order_id JOIN menu m ON m.id = i.menu_id
    WHERE o.order_time IS NOT NULL
    GROUP BY ALL
)
SELECT month, row_number() OVER best_first::INTEGER AS position, menu_id, name, portions, revenue
FROM monthly
WINDOW best_first AS (PARTITION BY month ORDER BY revenue DESC, menu_id)
QUALIFY position <= 10
