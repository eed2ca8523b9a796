SELECT country, count(DISTINCT stock_code) AS products,
       row_number() OVER (ORDER BY count(DISTINCT stock_code) DESC, country)::INTEGER AS sort_order
FROM invoice_lines
WHERE country IS NOT NULL
GROUP BY country
