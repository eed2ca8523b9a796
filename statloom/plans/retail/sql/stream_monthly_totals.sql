SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS year_month, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM invoice_lines
GROUP BY ALL
