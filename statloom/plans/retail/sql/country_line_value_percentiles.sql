WITH valued AS (
    SELECT country, quantity * price AS line_value FROM (${typed_lines})
    WHERE country IS NOT NULL AND isfinite(quantity * price)
), summary AS (
    SELECT country, count(*) AS n, quantile_cont(line_value, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS quantiles
    FROM valued
    GROUP BY country
)
SELECT country, n,
       unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])::DOUBLE AS probability,
       unnest(quantiles) AS quantile
FROM summary
