-- The outcome, id and number of each booking call.
WITH client AS (SELECT DISTINCT ON (client_code) * FROM restaurant_client ORDER BY client_code, id),
seat AS (SELECT DISTINCT ON (table_number) * FROM restaurant_table ORDER BY table_number, id),
counters AS (
    SELECT substr(reservation_number, 4, 2) AS year_code,
        CASE WHEN regexp_full_match(substr(reservation_number, 7, 10), '[0-9]+')
            THEN try_cast(substr(reservation_number, 7, 10) AS BIGINT) END AS counter
    FROM reservation
    WHERE regexp_matches(reservation_number, '^БР/[0-9][0-9]/')
),
years AS (
    SELECT year_code, max(counter) AS used, bool_or(counter IS NULL) AS is_bad
    FROM counters GROUP BY year_code
),
checked AS (
    SELECT c.cmd_seq, strftime(c.created_at, '%y') AS year_code, y.used,
        CASE WHEN k.id IS NULL THEN 'CLIENT_NOT_FOUND'
            WHEN s.id IS NULL THEN 'TABLE_NOT_FOUND'
            WHEN c.guests_count < 1 THEN 'GUESTS_BELOW_ONE'
            WHEN c.guests_count > s.seats_count THEN 'OVER_CAPACITY'
            WHEN c.planned_visit_at < c.created_at THEN 'VISIT_BEFORE_CREATION'
            WHEN y.is_bad THEN 'ERR_BAD_SEQUENCE' END AS refusal
    FROM call_log c
    LEFT JOIN client k ON k.client_code = c.client_code
    LEFT JOIN seat s ON s.table_number = c.table_number
    LEFT JOIN years y ON y.year_code = strftime(c.created_at, '%y')
    WHERE c.op = 'reservation_insert_auto'
),
counted AS (
    SELECT *, coalesce(used, 0)
        + row_number() OVER (PARTITION BY year_code, refusal ORDER BY cmd_seq) AS counter
    FROM checked
),
judged AS (
    SELECT *, coalesce(refusal, if(counter > 2147483647, 'ERR_BAD_SEQUENCE', 'OK')) AS outcome
    FROM counted
)
SELECT cmd_seq, outcome,
    CASE WHEN outcome = 'OK' THEN (SELECT coalesce(max(id), 0) FROM reservation)
        + row_number() OVER (PARTITION BY outcome ORDER BY cmd_seq) END AS reservation_id,
    CASE WHEN outcome = 'OK'
        THEN 'БР/' || year_code || '/' || lpad(counter::VARCHAR, 10, '0') END AS reservation_number
FROM judged
