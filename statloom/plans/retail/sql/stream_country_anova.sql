WITH samples AS (${country_observations})
SELECT test AS response, n, countries, ss_between, ss_within, f AS f_value, p_value FROM (${variance_analysis})
