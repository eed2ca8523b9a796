WITH ranked AS (
    SELECT test, residual, row_number() OVER (w ORDER BY residual) AS point_no, count(*) OVER w AS n,
           avg(residual) OVER w AS centre, stddev_pop(residual) OVER w AS deviation
    FROM (${country_observations}) WINDOW w AS (PARTITION BY test)
), shown AS (
    SELECT test, 1 + unnest(range(1001)) * (count(*) - 1) // 1000 AS point_no FROM ranked GROUP BY test
), positions AS (
    SELECT *, point_no / (n + 1) AS p FROM ranked SEMI JOIN shown USING (test, point_no)
)
SELECT test AS response, point_no, if(abs(residual) <= 1e-9, 0, residual) AS residual, normal_quantile,
       if(abs(centre + deviation * normal_quantile) <= 1e-9, 0, centre + deviation * normal_quantile) AS line_value
FROM (${with_normal_quantile})
