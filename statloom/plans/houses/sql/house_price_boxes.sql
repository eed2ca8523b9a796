SELECT column_name, category, count(*) AS n, min(price) AS min_value, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max_value
FROM house_sales UNPIVOT (category FOR column_name IN (bedrooms, bathrooms, floors))
WHERE isfinite(price) AND isfinite(category)
GROUP BY ALL
