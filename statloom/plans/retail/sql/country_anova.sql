WITH samples AS (${country_observations}), tests AS (${variance_analysis})
SELECT test AS response, 'country' AS term, ss_between AS sum_sq, d1 AS df, f AS f_value, p_value, significance
FROM tests
UNION ALL
SELECT test, 'residual', ss_within, d2, NULL, NULL, NULL FROM tests
