SELECT DISTINCT * REPLACE (CASE WHEN isfinite(adr) THEN adr END AS adr) FROM hotel_bookings
