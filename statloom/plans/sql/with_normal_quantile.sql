-- The table "positions" with the standard normal quantile of its p, by Newton steps from Tukey's approximation.
WITH RECURSIVE refined(p, step, z) AS (
    SELECT DISTINCT p, 0, 4.91 * (pow(p, 0.14) - pow(1 - p, 0.14)) FROM positions
    UNION ALL
    SELECT p, step + 1, z - (${standard_normal_cdf} - p) * sqrt(2 * pi()) * exp(z * z / 2)
    FROM refined WHERE step < 6
)
SELECT positions.*, if(abs(z) <= 1e-9, 0, z) AS normal_quantile
FROM positions JOIN refined USING (p)
WHERE step = 6
