-- The outcome of each call that links an ingredient to a dish.
WITH dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
item AS (SELECT DISTINCT ON (name) * FROM ingredient ORDER BY name, id)
SELECT c.cmd_seq,
    CASE WHEN d.id IS NULL THEN 'DISH_NOT_FOUND'
        WHEN i.id IS NULL THEN 'INGREDIENT_NOT_FOUND'
        WHEN l.menu_id IS NOT NULL
            OR row_number() OVER (PARTITION BY d.id, i.id ORDER BY c.cmd_seq) > 1 THEN 'LINK_EXISTS'
        ELSE 'OK' END AS outcome,
    if(i.id IS NULL, NULL, d.id) AS menu_id,
    if(d.id IS NULL, NULL, i.id) AS ingredient_id
FROM call_log c
LEFT JOIN dish d ON d.name = c.menu_name
LEFT JOIN item i ON i.name = c.ingredient_name
LEFT JOIN (SELECT DISTINCT * FROM menu_ingredient) l ON l.menu_id = d.id AND l.ingredient_id = i.id
WHERE c.op = 'menu_ingredient_insert'
