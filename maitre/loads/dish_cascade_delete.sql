-- The dishes that the feed deletes, with what goes with them.
WITH dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
deleted AS (
    FROM dish WHERE name IN (SELECT menu_name FROM load_feed WHERE kind = 'dish_delete')
),
still_used AS (
    SELECT ingredient_id FROM menu_ingredient WHERE menu_id NOT IN (SELECT id FROM deleted)
)
SELECT d.id AS menu_id, d.name, count(l.menu_id) AS links_deleted,
    count(DISTINCT l.ingredient_id) FILTER (l.ingredient_id NOT IN (FROM still_used))
        AS ingredients_freed
FROM deleted d LEFT JOIN menu_ingredient l ON l.menu_id = d.id
GROUP BY d.id, d.name
