SELECT * FROM (${booking_dedup}) WHERE is_canceled IN (0, 1)
