-- Orders, clients and revenue per day, month, year and overall.
WITH valued AS (
    SELECT o.*, coalesce(v.value, 0)::DECIMAL(38, 2) AS value
    FROM restaurant_order o
    LEFT JOIN (
        SELECT order_id, sum(quantity * item_price::DECIMAL(28, 2)) AS value
        FROM order_items GROUP BY order_id
    ) v ON v.order_id = o.id
),
periods AS (
    SELECT 'day' AS grain, strftime(order_time, '%Y-%m-%d') AS period, * FROM valued
    UNION ALL SELECT 'month', strftime(order_time, '%Y-%m'), * FROM valued
    UNION ALL SELECT 'year', strftime(order_time, '%Y'), * FROM valued
    UNION ALL SELECT 'all', 'all', * FROM valued
)
SELECT grain, period, count(*) AS order_count, count(DISTINCT client_id) AS client_count,
    sum(value) AS revenue, coalesce(sum(total_price), 0) AS stored_revenue
FROM periods WHERE period IS NOT NULL
GROUP BY grain, period
