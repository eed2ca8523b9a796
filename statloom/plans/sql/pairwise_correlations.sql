-- The correlation of every ordered pair of columns of the table "measures", on the rows that have both.
-- The added row of nulls makes every column appear even when the table is empty.
WITH stacked AS (
    SELECT row_id, name, CASE WHEN isfinite(value) THEN value END AS value
    FROM (
        SELECT row_number() OVER () AS row_id, COLUMNS(*)::DOUBLE FROM measures
        UNION ALL BY NAME SELECT 0 AS row_id
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation
FROM stacked a JOIN stacked b USING (row_id)
GROUP BY ALL
