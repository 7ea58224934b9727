-- Each feed line's problem, if any, and its typed values.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(seats_count, ' *[+-]?[0-9]+ *')
            THEN try_cast(seats_count AS INTEGER) END AS seats,
        CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+([.][0-9]+)? *')
                AND abs(try_cast(price AS DECIMAL(38, 2))) < 100000000
            THEN try_cast(price AS DECIMAL(10, 2)) END AS amount
    FROM load_feed
),
keyed AS (
    SELECT *,
        CASE WHEN kind = 'client' THEN client_code
            WHEN kind = 'waiter' THEN waiter_name
            WHEN kind = 'dining_table' THEN table_number
            WHEN kind IN ('dish', 'dish_delete') THEN menu_name
            WHEN kind = 'ingredient' THEN ingredient_name
            WHEN kind = 'recipe_link' THEN menu_name || ingredient_name
            ELSE order_number END AS line_key
    FROM typed
)
SELECT line_id, kind,
    CASE WHEN kind NOT IN ('client', 'waiter', 'dining_table', 'dish', 'dish_delete', 'ingredient',
            'recipe_link', 'open_order', 'order_reset') THEN 'UNKNOWN_KIND'
        WHEN line_key IS NULL THEN 'MISSING_KEY'
        WHEN kind IN ('client', 'open_order') AND length(rtrim(line_key, ' ')) > 20
            OR kind = 'ingredient' AND length(rtrim(line_key, ' ')) > 100 THEN 'TOO_LONG'
        WHEN kind = 'dining_table' AND seats_count IS NOT NULL AND seats IS NULL
            OR kind = 'dish' AND price IS NOT NULL AND amount IS NULL THEN 'BAD_NUMBER'
    END AS problem,
    seats AS seats_count, amount AS price,
    CASE WHEN regexp_full_match(
            sent_at, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d([.]\d{1,6})? *')
        THEN try_cast(trim(sent_at, ' ') AS TIMESTAMP) END AS sent_at
FROM keyed
