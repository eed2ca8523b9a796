-- One row per sale and numeric column.
SELECT row_id, column_name, value
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, sale_date))::DOUBLE FROM sales)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
