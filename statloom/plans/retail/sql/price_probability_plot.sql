WITH ordered AS (
    SELECT price AS value, row_number() OVER (ORDER BY price) AS point_no
    FROM (${typed_lines}) WHERE price IS NOT NULL
)
SELECT point_no, value AS price, normal_quantile, slope, intercept FROM (${probability_plot_points})
