-- A round trip through CSV changes nothing, except that the words for "missing" become null.
WITH missing(tokens) AS (VALUES (['', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None']))
SELECT if(invoice IN tokens, NULL, invoice) AS invoice, if(stock_code IN tokens, NULL, stock_code) AS stock_code,
       if(description IN tokens, NULL, description) AS description, quantity, invoice_date, price, customer_id,
       if(country IN tokens, NULL, country) AS country
FROM (${typed_lines}), missing
