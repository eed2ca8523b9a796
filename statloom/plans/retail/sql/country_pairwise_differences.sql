WITH ranked AS (
    SELECT test, country, value,
           rank() OVER (PARTITION BY test ORDER BY value) + (count(*) OVER (PARTITION BY test, value) - 1) / 2 AS mid_rank
    FROM (${country_observations})
), levels AS (
    SELECT test, country, count(*) AS n, quantile_cont(value, 0.5) AS median, avg(mid_rank) AS mean_rank
    FROM ranked GROUP BY ALL
), pairs AS (
    SELECT test AS response, a.country AS country_a, b.country AS country_b, a.n AS n_a, b.n AS n_b,
           a.median AS median_a, b.median AS median_b,
           (a.mean_rank - b.mean_rank) / nullif(sqrt(v * (1 / a.n + 1 / b.n)), 0) AS score,
           count(*) OVER (PARTITION BY test) AS comparisons
    FROM levels a JOIN levels b USING (test)
    JOIN (SELECT test, var_samp(mid_rank) AS v FROM ranked GROUP BY test) USING (test)
    WHERE a.country < b.country
), tails AS (
    -- Twice the normal density, integrated from |z| upwards with the substitution |z| + exp(u).
    SELECT *, sqrt(2 / pi()) * list_sum(list_transform(range(-700, 61), lambda i:
        0.05 * exp(i * 0.05::DOUBLE - pow(abs(score) + exp(i * 0.05), 2) / 2)
    )) AS tail
    FROM pairs
)
SELECT * EXCLUDE (score, comparisons, tail), if(abs(score) <= 1e-9, 0, score) AS z, if(tail < 1e-12, 0, tail) AS p_value,
       CASE WHEN tail * comparisons < 1e-12 THEN 0 WHEN tail * comparisons > 1 THEN 1 ELSE tail * comparisons END
           AS adjusted_p,
       adjusted_p < 0.05 AS significant
FROM tails
