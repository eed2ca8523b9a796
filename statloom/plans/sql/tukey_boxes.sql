-- A box with whiskers for each "box" of the table "stacked".
SELECT box, count(*) AS n, q1, median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM stacked
    JOIN (
        SELECT box, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM stacked GROUP BY box
    ) USING (box)
)
GROUP BY box, q1, median, q3
