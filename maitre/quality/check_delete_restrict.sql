-- Requested deletions that dependent rows would block.
WITH item AS (SELECT DISTINCT ON (name) * FROM ingredient ORDER BY name, id),
dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
parents (table_name, row_id, name, requests, blocking_rows) AS (
    SELECT 'ingredient', id, name,
        (SELECT count(*) FROM call_log WHERE op = 'ingredient_delete' AND ingredient_name = name),
        (SELECT count(*) FROM menu_ingredient WHERE ingredient_id = id)
    FROM item
    UNION ALL
    SELECT 'menu', id, name,
        (SELECT count(*) FROM load_feed WHERE kind = 'dish_delete' AND menu_name = name),
        (SELECT count(*) FROM order_items WHERE menu_id = id)
    FROM dish
)
SELECT * FROM parents WHERE requests > 0 AND blocking_rows > 0
