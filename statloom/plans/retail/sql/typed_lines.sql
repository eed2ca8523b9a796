SELECT * REPLACE (
           CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(price AS DOUBLE))
                THEN try_cast(price AS DOUBLE) END AS price
       ),
       strftime(invoice_date, '%Y-%m') AS year_month
FROM invoice_lines
