SELECT if(is_canceled = 1, 'cancelled', 'not cancelled') AS status, count(*) AS bookings,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS percentage
FROM (${labelled_bookings})
GROUP BY is_canceled
