SELECT hotel, count(*) AS bookings, count(*) FILTER (is_canceled = 1) AS cancelled,
       avg(is_canceled) AS cancellation_rate
FROM (${labelled_bookings})
WHERE hotel IS NOT NULL
GROUP BY hotel
