WITH ordered AS (
    SELECT country, products AS value, row_number() OVER (ORDER BY products, country) AS point_no
    FROM (${products_per_country})
)
SELECT country, point_no, value AS products, normal_quantile, slope, intercept FROM (${probability_plot_points})
