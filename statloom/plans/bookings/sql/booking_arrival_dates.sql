SELECT *, CASE WHEN lead_time BETWEEN arrival_date - DATE '9999-12-31' AND arrival_date - DATE '0001-01-01'
               THEN arrival_date - lead_time END AS booking_date
FROM (
    SELECT arrival_date_year, arrival_date_month, arrival_date_day_of_month, lead_time,
           month_no AS arrival_month_num,
           CASE WHEN arrival_date_year BETWEEN 1 AND 9999
                THEN try(make_date(arrival_date_year, month_no, arrival_date_day_of_month)) END AS arrival_date
    FROM (${booking_dedup}) LEFT JOIN (${calendar_months}) ON arrival_date_month = month_name
)
