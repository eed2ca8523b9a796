SELECT year_month, total_quantity FROM (${stream_monthly_totals})
