-- The outcome of each line that links a dish and an ingredient.
WITH dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
item AS (SELECT DISTINCT ON (name) * FROM ingredient ORDER BY name, id)
SELECT f.line_id,
    CASE WHEN d.id IS NULL OR i.id IS NULL THEN 'NO_MATCH'
        WHEN l.menu_id IS NOT NULL
            OR row_number() OVER (PARTITION BY d.id, i.id ORDER BY f.line_id) > 1 THEN 'EXISTS'
        ELSE 'OK' END AS outcome,
    if(i.id IS NULL, NULL, d.id) AS menu_id,
    if(d.id IS NULL, NULL, i.id) AS ingredient_id
FROM load_feed f
LEFT JOIN dish d ON d.name = f.menu_name
LEFT JOIN item i ON i.name = f.ingredient_name
LEFT JOIN (SELECT DISTINCT * FROM menu_ingredient) l ON l.menu_id = d.id AND l.ingredient_id = i.id
WHERE f.kind = 'recipe_link'
