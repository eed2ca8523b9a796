-- The table "ordered" (point_no, value) with normal quantiles and the least-squares line.
WITH positions AS (
    SELECT *, CASE point_no WHEN n THEN pow(0.5, 1 / n) WHEN 1 THEN 1 - pow(0.5, 1 / n)
                            ELSE (point_no - 0.3175::DOUBLE) / (n + 0.365::DOUBLE) END AS p
    FROM (SELECT *, count(*) OVER () AS n FROM ordered)
)
SELECT *, CASE WHEN n > 1 THEN regr_slope(value, normal_quantile) OVER () END AS slope,
       CASE WHEN n > 1 THEN regr_intercept(value, normal_quantile) OVER () END AS intercept
FROM (${with_normal_quantile})
