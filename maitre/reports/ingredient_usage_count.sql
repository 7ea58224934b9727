-- The number of dishes that use each ingredient.
SELECT i.id AS ingredient_id, i.name, count(l.menu_id) AS dish_count, dish_count = 0 AS deletable
FROM ingredient i LEFT JOIN menu_ingredient l ON l.ingredient_id = i.id
GROUP BY i.id, i.name
