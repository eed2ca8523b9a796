-- The Kruskal-Wallis test of value by country for each test of the table "samples".
WITH ranked AS (
    SELECT test, country, count(*) OVER (PARTITION BY test, value) AS ties,
           rank() OVER (PARTITION BY test ORDER BY value) + (ties - 1) / 2 AS mid_rank,
           (count(*) OVER (PARTITION BY test) + 1) / 2 AS middle
    FROM samples
), levels AS (
    SELECT test, count(*) AS size, sum(mid_rank - middle) AS excess, sum(ties * ties - 1) AS tie_terms
    FROM ranked GROUP BY test, country
)
SELECT *, ${chi_squared_upper_tail} AS p_value
FROM (
    SELECT test, sum(size)::BIGINT AS n, count(*) - 1 AS df,
           CASE WHEN df > 0 THEN 12 / n / (n + 1) * sum(excess * excess / size)
                                 / nullif(1 - sum(tie_terms) / (n::HUGEINT * n * n - n), 0) END AS x
    FROM levels GROUP BY test
)
