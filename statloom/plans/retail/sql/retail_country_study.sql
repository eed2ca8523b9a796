WITH samples AS (${country_observations})
SELECT response, normality.n, coalesce(countries, 0) AS countries,
       f AS anova_f, means.p_value AS anova_p, significance, ks_d, f_p AS variance_p,
       CASE normality.violated OR spread.violated WHEN true THEN 'kruskal_wallis' WHEN false THEN 'anova' END
           AS recommended,
       h AS kruskal_h, ranks.p_value AS kruskal_p
FROM (SELECT test AS response, * FROM (${variance_analysis})) means
RIGHT JOIN (${country_residual_normality}) normality USING (response)
JOIN (${country_variance_test}) spread USING (response)
JOIN (${country_kruskal_wallis}) ranks USING (response)
