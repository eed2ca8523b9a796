-- The added row of nulls makes every column appear even when the table is empty.
WITH ranked AS (
    SELECT feature, is_canceled, value,
           rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM (${labelled_bookings} UNION ALL BY NAME SELECT NULL AS adr)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (${booking_numeric_features}))
)
SELECT feature, count(value) FILTER (is_canceled = 1) AS positives,
       count(value) FILTER (is_canceled = 0) AS negatives,
       (sum(mid_rank) FILTER (is_canceled = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
