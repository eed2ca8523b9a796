SELECT invoice, stock_code, quantity, price, year_month, country FROM (${typed_lines})
