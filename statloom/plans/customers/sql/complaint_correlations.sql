-- The added row of nulls makes every column appear even when the table is empty.
WITH features AS (
    SELECT id, feature, value
    FROM (
        SELECT * EXCLUDE (education, marital_status) REPLACE (dt_customer - DATE '1970-01-01' AS dt_customer)
        FROM (${prepared_customers})
        UNION ALL BY NAME SELECT NULL AS id
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT * FROM (${customer_dummy_encoding})
)
SELECT *, row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, feature)::INTEGER AS sort_order
FROM (
    SELECT feature, count(value + complain) AS n,
           CASE WHEN isfinite(corr(value, complain)) THEN corr(value, complain) END AS correlation
    FROM features LEFT JOIN campaign_customers USING (id) GROUP BY feature
)
