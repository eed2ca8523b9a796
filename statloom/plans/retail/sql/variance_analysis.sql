-- The F test of value by country for each test of the table "samples".
SELECT *, ${f_upper_tail} AS p_value,
       CASE WHEN p_value < 0.001 THEN 'very significant' WHEN p_value < 0.05 THEN 'significant'
            WHEN p_value >= 0.05 THEN 'not significant' END AS significance
FROM (
    SELECT test, count(*) AS n, count(DISTINCT country) AS countries, countries - 1 AS d1, n - countries AS d2,
           sum((level_mean - grand_mean) ** 2) AS ss_between,
           sum(if(varies, (value - level_mean) ** 2, 0)) AS ss_within,
           ss_between / nullif(d1, 0) / (nullif(ss_within, 0) / nullif(d2, 0)) AS f
    FROM (
        SELECT test, country, value, avg(value) OVER (PARTITION BY test) AS grand_mean,
               avg(value) OVER level AS level_mean, min(value) OVER level < max(value) OVER level AS varies
        FROM samples WINDOW level AS (PARTITION BY test, country)
    )
    GROUP BY test
)
