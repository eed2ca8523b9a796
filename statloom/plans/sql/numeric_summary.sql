-- Summary statistics per column_name of the table "stacked", whose missing values are null.
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM (SELECT column_name, CASE WHEN isfinite(value) THEN value END AS value FROM stacked)
GROUP BY column_name
