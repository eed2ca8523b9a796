SELECT column_name, category, is_canceled, count(*) AS bookings
FROM (SELECT * REPLACE (is_repeated_guest::VARCHAR AS is_repeated_guest) FROM (${labelled_bookings}))
UNPIVOT (category FOR column_name IN (
    hotel, meal, market_segment, distribution_channel, is_repeated_guest, deposit_type, customer_type
))
GROUP BY ALL
