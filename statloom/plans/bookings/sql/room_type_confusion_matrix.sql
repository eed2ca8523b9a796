WITH pairs AS (
    SELECT reserved_room_type AS actual, assigned_room_type AS predicted, count(*) AS bookings
    FROM (${booking_dedup}) WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
), classes AS (SELECT actual FROM pairs UNION SELECT predicted FROM pairs)
SELECT actual, predicted, coalesce(bookings, 0) AS bookings
FROM (SELECT actual, unnest((SELECT list(actual) FROM classes)) AS predicted FROM classes)
LEFT JOIN pairs USING (actual, predicted)
