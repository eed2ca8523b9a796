WITH bookings AS (${booking_dedup})
SELECT coalesce(lead_time, avg(lead_time) OVER ()) AS lead_time,
       coalesce(stays_in_weekend_nights, avg(stays_in_weekend_nights) OVER ()) AS stays_in_weekend_nights,
       coalesce(stays_in_week_nights, avg(stays_in_week_nights) OVER ()) AS stays_in_week_nights,
       coalesce(adults, avg(adults) OVER ()) AS adults,
       coalesce(children, avg(children) OVER ()) AS children,
       coalesce(babies, avg(babies) OVER ()) AS babies,
       coalesce(previous_cancellations, avg(previous_cancellations) OVER ()) AS previous_cancellations,
       coalesce(previous_bookings_not_canceled, avg(previous_bookings_not_canceled) OVER ())
           AS previous_bookings_not_canceled,
       coalesce(booking_changes, avg(booking_changes) OVER ()) AS booking_changes,
       coalesce(days_in_waiting_list, avg(days_in_waiting_list) OVER ()) AS days_in_waiting_list,
       coalesce(adr, avg(adr) OVER ()) AS adr,
       coalesce(required_car_parking_spaces, avg(required_car_parking_spaces) OVER ())
           AS required_car_parking_spaces,
       coalesce(total_of_special_requests, avg(total_of_special_requests) OVER ())
           AS total_of_special_requests,
       coalesce(hotel, (
           SELECT hotel FROM bookings WHERE hotel IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS hotel,
       coalesce(meal, (
           SELECT meal FROM bookings WHERE meal IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS meal,
       coalesce(market_segment, (
           SELECT market_segment FROM bookings WHERE market_segment IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS market_segment,
       coalesce(distribution_channel, (
           SELECT distribution_channel FROM bookings WHERE distribution_channel IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS distribution_channel,
       coalesce(is_repeated_guest, (
           SELECT is_repeated_guest FROM bookings WHERE is_repeated_guest IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS is_repeated_guest,
       coalesce(deposit_type, (
           SELECT deposit_type FROM bookings WHERE deposit_type IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS deposit_type,
       coalesce(customer_type, (
           SELECT customer_type FROM bookings WHERE customer_type IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS customer_type
FROM bookings
