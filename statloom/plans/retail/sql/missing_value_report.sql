WITH present AS (
    UNPIVOT (SELECT 'invoice_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM invoice_lines)
    ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    UNPIVOT (SELECT 'hotel_bookings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM (${booking_dedup}))
    ON COLUMNS(* EXCLUDE (table_name, row_count))
)
SELECT table_name, name AS column_name, row_count - value AS missing,
       round_even(missing / row_count * 100 * 100, 0) / 100 AS percentage,
       row_number() OVER (PARTITION BY table_name ORDER BY value, name)::INTEGER AS sort_order
FROM present
WHERE value < row_count
