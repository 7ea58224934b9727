-- Each waiter's monthly revenue, rank and change.
WITH valued AS (
    SELECT o.*, coalesce(v.value, 0)::DECIMAL(38, 2) AS value
    FROM restaurant_order o
    LEFT JOIN (
        SELECT order_id, sum(quantity * item_price::DECIMAL(28, 2)) AS value
        FROM order_items GROUP BY order_id
    ) v ON v.order_id = o.id
),
monthly AS (
    SELECT waiter_id, date_trunc('month', order_time)::DATE AS month,
        count(*) AS order_count, sum(value) AS revenue
    FROM valued WHERE order_time IS NOT NULL AND waiter_id IN (SELECT id FROM waiter)
    GROUP BY ALL
)
SELECT a.*, rank() OVER (PARTITION BY a.month ORDER BY a.revenue DESC)::INTEGER AS revenue_rank,
    a.revenue - b.revenue AS revenue_change
FROM monthly a
LEFT JOIN monthly b ON b.waiter_id = a.waiter_id AND b.month + INTERVAL 1 MONTH = a.month
