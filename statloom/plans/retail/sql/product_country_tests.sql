WITH samples AS (
    SELECT stock_code AS test, country, quantity::DOUBLE AS value FROM invoice_lines
    WHERE stock_code IS NOT NULL AND country IS NOT NULL AND quantity IS NOT NULL
)
SELECT test AS stock_code, means.n, countries, if(f < 1e-9, 0, f) AS anova_f, means.p_value AS anova_p,
       significance, if(x < 1e-9, 0, x) AS kruskal_h, ranks.p_value AS kruskal_p
FROM (${variance_analysis}) means JOIN (${rank_analysis}) ranks USING (test)
WHERE countries >= 2
