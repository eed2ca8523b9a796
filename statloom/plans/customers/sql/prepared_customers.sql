SELECT * EXCLUDE (z_cost_contact, z_revenue) REPLACE (
           if(isfinite(income), income, median(income) FILTER (isfinite(income)) OVER ()) AS income,
           CASE WHEN regexp_full_match(dt_customer, '\d\d?-\d\d?-\d{4}') AND dt_customer NOT LIKE '%-0000'
                THEN try_strptime(dt_customer, '%d-%m-%Y')::DATE END AS dt_customer
       ),
       2025 - year_birth AS age, kidhome + teenhome AS total_children,
       list_sum([0, mnt_wines, mnt_fruits, mnt_meat_products, mnt_fish_products, mnt_sweet_products,
                 mnt_gold_prods])::BIGINT AS total_spent
FROM campaign_customers
