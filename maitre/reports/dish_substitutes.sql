-- For each dish, the three dishes with the most similar recipe.
WITH link AS (SELECT DISTINCT * FROM menu_ingredient WHERE menu_id IN (SELECT id FROM menu)),
sized AS (SELECT *, count(*) OVER (PARTITION BY menu_id) AS size FROM link),
pair AS (
    SELECT a.menu_id, b.menu_id AS substitute_id, count(*) AS shared_ingredients,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.ingredient_id = b.ingredient_id AND a.menu_id != b.menu_id
    GROUP BY a.menu_id, b.menu_id, a.size, b.size
)
SELECT menu_id,
    (row_number() OVER (PARTITION BY menu_id ORDER BY similarity DESC, substitute_id))::INT AS position,
    substitute_id, shared_ingredients, similarity
FROM pair QUALIFY position <= 3
