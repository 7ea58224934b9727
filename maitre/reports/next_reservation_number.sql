-- Each year's last counter and next reservation number.
WITH counters AS (
    SELECT substr(reservation_number, 4, 2) AS year_code,
        CASE WHEN regexp_full_match(substr(reservation_number, 7, 10), '[0-9]+')
            THEN try_cast(substr(reservation_number, 7, 10) AS BIGINT) END AS counter
    FROM reservation
    WHERE regexp_matches(reservation_number, '^БР/[0-9][0-9]/')
),
years AS (
    SELECT year_code FROM counters
    UNION
    SELECT strftime(created_at, '%y') FROM call_log
    WHERE op = 'reservation_insert_auto' AND created_at IS NOT NULL
)
SELECT y.year_code, count(c.year_code) AS numbers, numbers - count(c.counter) AS bad_numbers,
    coalesce(max(c.counter), 0) AS last_counter,
    CASE WHEN bad_numbers = 0 AND last_counter + 1 <= 2147483647
        THEN printf('БР/%s/%010d', y.year_code, last_counter + 1) END AS next_number
FROM years y LEFT JOIN counters c ON c.year_code = y.year_code
GROUP BY y.year_code
