-- Link pairs with a null part or several rows.
WITH links (table_name, left_id, right_id) AS (
    SELECT 'menu_ingredient', menu_id, ingredient_id FROM menu_ingredient
    UNION ALL SELECT 'reservation_tables', reservation_id, table_id FROM reservation_tables
)
SELECT table_name, left_id, right_id,
    if(left_id IS NULL OR right_id IS NULL, 'NULL_KEY', 'REPEATED') AS problem,
    count(*) AS row_count
FROM links GROUP BY table_name, left_id, right_id
HAVING left_id IS NULL OR right_id IS NULL OR count(*) > 1
