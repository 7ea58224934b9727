-- The outcome of each call that deletes an ingredient. A name passes on until an id is in use.
WITH item AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS place,
        (SELECT count(*) FROM menu_ingredient l WHERE l.ingredient_id = i.id) AS uses
    FROM ingredient i
),
numbered AS (
    SELECT cmd_seq, ingredient_name,
        row_number() OVER (PARTITION BY ingredient_name ORDER BY cmd_seq) AS attempt,
        (SELECT min(place) FROM item WHERE name = ingredient_name AND uses > 0) AS last_place
    FROM call_log WHERE op = 'ingredient_delete'
)
SELECT cmd_seq,
    CASE WHEN id IS NULL THEN 'INGREDIENT_NOT_FOUND' WHEN uses > 0 THEN 'INGREDIENT_IN_USE'
        ELSE 'OK' END AS outcome,
    id AS ingredient_id,
    uses AS dish_count
FROM numbered LEFT JOIN item ON name = ingredient_name AND place = least(attempt, last_place)
