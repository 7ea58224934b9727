-- The outcome of each call that adds a dining table.
WITH seat AS (SELECT DISTINCT ON (table_number) * FROM restaurant_table ORDER BY table_number, id),
judged AS (
    SELECT c.cmd_seq, c.seats_count, s.id, s.seats_count AS seats,
        first_value(c.seats_count) OVER same_number AS first_seats,
        c.table_number IS NULL OR (s.id IS NULL AND row_number() OVER same_number = 1) AS is_new
    FROM call_log c LEFT JOIN seat s ON s.table_number = c.table_number
    WHERE c.op = 'restaurant_table_insert'
    WINDOW same_number AS (PARTITION BY c.table_number ORDER BY c.cmd_seq)
)
SELECT cmd_seq, if(is_new, 'OK', 'TABLE_EXISTS') AS outcome,
    CASE WHEN is_new THEN (SELECT coalesce(max(id), 0) FROM restaurant_table)
        + row_number() OVER (PARTITION BY is_new ORDER BY cmd_seq) END AS table_id,
    CASE WHEN is_new THEN seats_count WHEN id IS NULL THEN first_seats ELSE seats END
        AS stored_seats
FROM judged
