-- The runs of counters missing from each year's sequence.
WITH counters AS (
    SELECT substr(reservation_number, 4, 2) AS year_code,
        CASE WHEN regexp_full_match(substr(reservation_number, 7, 10), '[0-9]+')
            THEN try_cast(substr(reservation_number, 7, 10) AS BIGINT) END AS counter
    FROM reservation
    WHERE regexp_matches(reservation_number, '^БР/[0-9][0-9]/')
)
SELECT year_code, previous + 1 AS gap_start, counter - 1 AS gap_end,
    counter - previous - 1 AS missing
FROM (
    SELECT *, lag(counter, 1, 0) OVER (PARTITION BY year_code ORDER BY counter) AS previous
    FROM counters WHERE counter > 0
)
WHERE counter - previous > 1
