WITH stacked AS (
    SELECT is_canceled AS box, lead_time::DOUBLE AS value FROM (${labelled_bookings}) WHERE lead_time IS NOT NULL
)
SELECT box AS is_canceled, * EXCLUDE box FROM (${tukey_boxes})
