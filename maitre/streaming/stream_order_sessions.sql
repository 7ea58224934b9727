-- Each order's sessions of add-item calls once the whole log has arrived.
WITH calls AS (
    SELECT order_number, sent_at, quantity,
        sent_at - INTERVAL 15 MINUTE
            > lag(sent_at) OVER (PARTITION BY order_number ORDER BY sent_at) AS after_pause
    FROM call_log
    WHERE op = 'order_add_item_recalc' AND order_number IS NOT NULL AND sent_at IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY order_number ORDER BY sent_at) AS session
    FROM calls
)
SELECT order_number, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS calls,
    coalesce(sum(quantity) FILTER (quantity >= 1), 0)::BIGINT AS portions
FROM numbered GROUP BY order_number, session
