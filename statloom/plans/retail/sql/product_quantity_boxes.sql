WITH stacked AS (
    SELECT stock_code AS box, quantity::DOUBLE AS value FROM invoice_lines
    WHERE stock_code IS NOT NULL AND quantity IS NOT NULL
)
SELECT box AS stock_code, * EXCLUDE box FROM (${tukey_boxes})
