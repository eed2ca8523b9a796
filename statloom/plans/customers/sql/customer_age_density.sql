WITH ages AS (
    SELECT age AS value, count(*) OVER () AS n, min(age) OVER () AS low, max(age) OVER () AS high,
           stddev_samp(age) OVER () * pow(n, -0.2) AS bandwidth
    FROM (${prepared_customers}) WHERE age IS NOT NULL
), curve AS (
    SELECT point_no::INTEGER AS point_no, low + (point_no - 1) * (high - low) / 199 AS age,
           n * (high - low) / 20 AS area,
           avg(exp(-(((low + (point_no - 1) * (high - low) / 199 - value) / bandwidth) ** 2) / 2)
               / (bandwidth * sqrt(2 * pi()))) AS height
    FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM ages WHERE low < high)
    GROUP BY ALL
)
SELECT point_no, age, if(height <= 1e-9, 0, height) AS density,
       if(height * area <= 1e-9, 0, height * area) AS scaled_count
FROM curve
