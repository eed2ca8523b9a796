WITH stacked AS (
    SELECT column_name, value::VARCHAR::DECIMAL(30, 12) AS value
    FROM house_sales UNPIVOT (value FOR column_name IN (
        price, sqft_living, bedrooms, bathrooms, floors, sqft_above, sqft_basement
    ))
    WHERE isfinite(value)
), steps AS (
    SELECT (unnest([1, 2, 5]) || 'e' || power)::DECIMAL(30, 12) AS step FROM range(-12, 16) t(power)
), layouts AS (
    SELECT column_name, low, high, min(step) AS step
    FROM (SELECT column_name, min(value) AS low, max(value) AS high FROM stacked GROUP BY ALL)
    JOIN steps ON coalesce(nullif(high - low, 0), nullif(abs(low), 0), 1) <= 40 * step
    GROUP BY ALL
), binned AS (
    SELECT column_name, step,
           value - (value % step + step) % step - if(value = high AND high > low AND value % step = 0, step, 0) AS edge
    FROM stacked JOIN layouts USING (column_name)
)
SELECT column_name, round(edge / step)::BIGINT AS bin_no, edge::DOUBLE AS bin_start,
       (edge + step)::DOUBLE AS bin_end, count(*) AS n
FROM binned
GROUP BY ALL
