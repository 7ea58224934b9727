-- The rules that each stored reservation breaks.
WITH seating AS (
    SELECT reservation_id, sum(seats_count) AS seats, bool_or(seats_count IS NULL) AS is_unknown
    FROM (SELECT DISTINCT * FROM reservation_tables) JOIN restaurant_table ON id = table_id
    GROUP BY reservation_id
),
tested AS (
    SELECT r.id AS reservation_id, unnest([
        if(s.reservation_id IS NULL, 'NO_TABLE', NULL),
        if(guests_count < 1, 'GUESTS_BELOW_ONE', NULL),
        if(NOT is_unknown AND guests_count > seats, 'OVER_CAPACITY', NULL),
        if(planned_visit_at < created_at, 'VISIT_BEFORE_CREATION', NULL),
        if(status = 'cancelled' AND cancelled_at + INTERVAL 24 HOUR > planned_visit_at,
            'CANCEL_TOO_LATE', NULL),
        if(status IN ('active', 'cancelled'), NULL, 'BAD_STATUS'),
        if(regexp_full_match(reservation_number, 'БР/[0-9]{2}/[0-9]{10}'),
            if(reservation_number[4:5] != strftime(created_at, '%y'), 'WRONG_YEAR', NULL),
            'BAD_NUMBER')
    ]) AS rule_name
    FROM reservation r LEFT JOIN seating s ON s.reservation_id = r.id
)
SELECT * FROM tested WHERE rule_name IS NOT NULL
