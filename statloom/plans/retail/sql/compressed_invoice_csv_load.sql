FROM (${large_invoice_csv_load})
