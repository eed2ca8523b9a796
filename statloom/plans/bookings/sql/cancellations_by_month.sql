SELECT month_no, month_name, slots.is_canceled, count(arrival_date_month) AS bookings
FROM (SELECT *, unnest([0, 1]) AS is_canceled FROM (${calendar_months})) slots
LEFT JOIN (${booking_dedup}) b ON b.arrival_date_month = month_name AND b.is_canceled = slots.is_canceled
GROUP BY ALL
