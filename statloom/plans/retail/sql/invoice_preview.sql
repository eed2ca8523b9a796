SELECT * FROM invoice_lines
ORDER BY invoice_date, invoice, stock_code, description, quantity, price, customer_id, country
LIMIT 5
