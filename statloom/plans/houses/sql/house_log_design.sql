SELECT sqft_living, bathrooms, waterfront, view_rating, condition_rating, grade, ln(price) AS log_price
FROM house_sales
WHERE isfinite(COLUMNS(* EXCLUDE (id, sale_date, zipcode))::DOUBLE) AND price > 0
