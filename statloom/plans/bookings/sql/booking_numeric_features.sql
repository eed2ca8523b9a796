lead_time, stays_in_weekend_nights, stays_in_week_nights, adults, children, babies, previous_cancellations,
previous_bookings_not_canceled, booking_changes, days_in_waiting_list, adr, required_car_parking_spaces,
total_of_special_requests
