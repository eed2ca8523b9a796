WITH stacked AS (
    SELECT id, name, value FROM campaign_customers UNPIVOT INCLUDE NULLS (value FOR name IN (education, marital_status))
), levels AS (
    SELECT name, value AS level FROM stacked WHERE value IS NOT NULL GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY value) > 1
)
SELECT id, name || '_' || level AS feature, (value IS NOT DISTINCT FROM level)::INTEGER AS flag
FROM stacked JOIN levels USING (name)
