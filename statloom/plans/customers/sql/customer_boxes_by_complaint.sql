WITH stacked AS (
    SELECT struct_pack(measure, complain) AS box, value
    FROM (${prepared_customers})
    UNPIVOT (value FOR measure IN (income, age, total_spent, total_children, recency, num_web_visits_month))
    WHERE complain IS NOT NULL
)
SELECT box.measure, box.complain, * EXCLUDE box FROM (${tukey_boxes})
