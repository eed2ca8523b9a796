SELECT test AS response, country, residual_bin, min(fitted) AS fitted,
       min(low + residual_bin * (high - low) / 50) AS residual_start, count(*) AS n
FROM (
    SELECT *, min(residual) OVER (PARTITION BY test) AS low, max(residual) OVER (PARTITION BY test) AS high,
           if(low = high, 0, least(floor(50 * (residual - low) / (high - low)), 49))::INTEGER AS residual_bin
    FROM (${country_observations})
)
GROUP BY test, country, residual_bin
