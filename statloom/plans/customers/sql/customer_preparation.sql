SELECT id, income, dt_customer, age, total_children, total_spent FROM (${prepared_customers})
