WITH bookings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
           coalesce(arrival_date_year < max(arrival_date_year) OVER (), false) AS is_train
    FROM (${booking_dedup})
), numbers AS (
    SELECT row_id, is_train, name, coalesce(value, avg(value) FILTER (is_train) OVER (PARTITION BY name)) AS value
    FROM bookings UNPIVOT INCLUDE NULLS (value FOR name IN (${booking_numeric_features}))
), scores AS (
    SELECT row_id, is_train, name,
           (value - avg(value) FILTER (is_train) OVER w)
               / coalesce(nullif(stddev_pop(value) FILTER (is_train) OVER w, 0), 1) AS score
    FROM numbers WINDOW w AS (PARTITION BY name)
), categories AS (
    SELECT row_id, is_train, unnest(range(7)) AS place,
           unnest([hotel, meal, market_segment, distribution_channel, is_repeated_guest::VARCHAR, deposit_type,
                   customer_type]) AS value
    FROM bookings
), levels AS (
    SELECT place, value AS level, if(place = 4, try_cast(value AS INTEGER), 0) AS number,
           first(value) OVER (PARTITION BY place ORDER BY count(*) DESC, number, value) AS most_frequent
    FROM categories WHERE is_train AND value IS NOT NULL GROUP BY place, value
), encoded AS (
    SELECT row_id, list((coalesce(value, most_frequent) = level)::INTEGER ORDER BY place, number, level) AS flags
    FROM categories JOIN levels USING (place) GROUP BY row_id
)
SELECT is_train, ${booking_numeric_features}, coalesce(flags, []) AS indicators
FROM (
    PIVOT scores ON name IN (${booking_numeric_features})
    USING first(if(abs(score) <= 1e-9, 0, score)) GROUP BY row_id, is_train
) LEFT JOIN encoded USING (row_id)
