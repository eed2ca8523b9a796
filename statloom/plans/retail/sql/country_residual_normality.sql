-- The p-value is Kolmogorov's limit with a finite-sample correction, which holds for more than 20 lines.
WITH scores AS (
    SELECT test, residual / nullif(stddev_pop(residual) OVER (PARTITION BY test), 0) AS z,
           row_number() OVER (PARTITION BY test ORDER BY residual) AS place, count(*) OVER (PARTITION BY test) AS n
    FROM (${country_observations})
), steps AS (
    SELECT test, n, z, (min(place) - 1) / n AS below, max(place) / n AS through FROM scores GROUP BY test, n, z
), distances AS (
    SELECT test, n, max(greatest(through - expected, expected - below)) AS ks_d,
           sqrt(n) * ks_d + 1 / (6 * sqrt(n)) + (sqrt(n) * ks_d - 1) / (4 * n) AS x
    FROM (SELECT *, ${standard_normal_cdf} AS expected FROM steps) GROUP BY test, n
)
SELECT test AS response, coalesce(n, 0) AS n, ks_d, if(tail < 1e-12, 0, tail) AS ks_p, tail < 0.05 AS violated
FROM (SELECT *, list_sum([-2 * pow(-1, k) * exp(-2 * k * k * x * x) FOR k IN range(1, 200)]) AS tail FROM distances)
RIGHT JOIN (${responses}) USING (test)
