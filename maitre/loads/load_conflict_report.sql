-- Offered values that differ from those stored under the same key.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(seats_count, ' *[+-]?[0-9]+ *')
            THEN try_cast(seats_count AS INTEGER) END AS seats,
        CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+([.][0-9]+)? *')
                AND abs(try_cast(price AS DECIMAL(38, 2))) < 100000000
            THEN try_cast(price AS DECIMAL(10, 2)) END AS amount
    FROM load_feed
),
client AS (SELECT DISTINCT ON (client_code) * FROM restaurant_client ORDER BY client_code, id),
seat AS (SELECT DISTINCT ON (table_number) * FROM restaurant_table ORDER BY table_number, id),
dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
clients AS (
    SELECT f AS offered, c AS held
    FROM typed f JOIN client c ON c.client_code = f.client_code WHERE f.kind = 'client'
),
compared (line_id, column_name, row_id, stored_value, offered_value) AS (
    SELECT offered.line_id, 'full_name', held.id, held.full_name, offered.full_name FROM clients
    UNION ALL
    SELECT offered.line_id, 'passport', held.id, held.passport, offered.passport FROM clients
    UNION ALL
    SELECT offered.line_id, 'card_number', held.id, held.card_number, offered.card_number
    FROM clients
    UNION ALL
    SELECT f.line_id, 'seats_count', s.id, s.seats_count::VARCHAR, f.seats::VARCHAR
    FROM typed f JOIN seat s ON s.table_number = f.table_number
    WHERE f.kind = 'dining_table' AND (f.seats_count IS NULL OR f.seats IS NOT NULL)
    UNION ALL
    SELECT f.line_id, 'price', d.id, d.price::VARCHAR, f.amount::VARCHAR
    FROM typed f JOIN dish d ON d.name = f.menu_name
    WHERE f.kind = 'dish' AND (f.price IS NULL OR f.amount IS NOT NULL)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM offered_value
