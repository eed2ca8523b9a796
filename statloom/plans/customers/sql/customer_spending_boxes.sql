WITH stacked AS (
    SELECT box, value::DOUBLE AS value
    FROM (${prepared_customers}) UNPIVOT (value FOR box IN (COLUMNS('^(mnt_.*|total_spent)$')))
)
SELECT box AS column_name, * EXCLUDE box FROM (${tukey_boxes})
