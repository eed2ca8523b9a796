-- The added row of nulls makes every column appear even when the table is empty.
WITH stacked AS (
    FROM (${booking_dedup} UNION ALL BY NAME SELECT NULL AS adr)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        is_canceled, arrival_date_year, arrival_date_week_number, arrival_date_day_of_month, is_repeated_guest,
        ${booking_numeric_features}
    ))
)
${numeric_summary}
