-- One row per response (as "test") and line that has it and a country.
SELECT test, invoice, stock_code, country, value, avg(value) OVER (PARTITION BY test, country) AS fitted,
       value - fitted AS residual
FROM (${typed_lines}) UNPIVOT (value FOR test IN (quantity, price))
WHERE country IS NOT NULL
