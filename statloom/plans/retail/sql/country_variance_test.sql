WITH samples AS (SELECT test, country, residual * residual AS value FROM (${country_observations})),
statistics AS (
    SELECT *, d1 AS df, n * ss_between / nullif(ss_between + ss_within, 0) AS x FROM (${variance_analysis})
)
SELECT test AS response, coalesce(n, 0) AS n, df, x AS lm, lm_p, f AS f_value, p_value AS f_p,
       p_value < 0.05 AS violated
FROM (${responses}) LEFT JOIN (SELECT *, ${chi_squared_upper_tail} AS lm_p FROM statistics) USING (test)
