-- The outcome of each table, dish and ingredient line, with the values stored for its key.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(seats_count, ' *[+-]?[0-9]+ *')
            THEN try_cast(seats_count AS INTEGER) END AS seats,
        CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+([.][0-9]+)? *')
                AND abs(try_cast(price AS DECIMAL(38, 2))) < 100000000
            THEN try_cast(price AS DECIMAL(10, 2)) END AS amount
    FROM load_feed
),
lines (line_id, kind, name, seats, amount, is_bad) AS (
    SELECT line_id, kind, table_number, seats, NULL,
        table_number IS NULL OR (seats_count IS NOT NULL AND seats IS NULL)
    FROM typed WHERE kind = 'dining_table'
    UNION ALL
    SELECT line_id, kind, menu_name, NULL, amount,
        menu_name IS NULL OR (price IS NOT NULL AND amount IS NULL)
    FROM typed WHERE kind = 'dish'
    UNION ALL
    SELECT line_id, kind, ingredient_name, NULL, NULL,
        ingredient_name IS NULL OR length(rtrim(ingredient_name, ' ')) > 100
    FROM typed WHERE kind = 'ingredient'
),
holders AS (
    SELECT DISTINCT ON (kind, name) *
    FROM (
        SELECT kind, name, seats, amount, NULL::BIGINT AS id, line_id FROM lines WHERE NOT is_bad
        UNION ALL
        SELECT 'dining_table', table_number, seats_count, NULL, id, NULL FROM restaurant_table
        UNION ALL SELECT 'dish', name, NULL, price, id, NULL FROM menu
        UNION ALL SELECT 'ingredient', name, NULL, NULL, id, NULL FROM ingredient
    )
    ORDER BY kind, name, id NULLS LAST, line_id
)
SELECT l.line_id, l.kind,
    CASE WHEN l.is_bad THEN 'REJECTED' WHEN h.line_id = l.line_id THEN 'OK'
        ELSE 'EXISTS' END AS outcome,
    h.seats AS seats_count, h.amount AS price
FROM lines l LEFT JOIN holders h ON h.kind = l.kind AND h.name = l.name AND NOT l.is_bad
