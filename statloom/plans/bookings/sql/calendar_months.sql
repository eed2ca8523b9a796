SELECT number::INTEGER AS month_no, monthname(make_date(2000, number, 1)) AS month_name FROM range(1, 13) t(number)
