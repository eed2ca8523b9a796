-- The standard normal distribution function at z, from the series of the incomplete gamma function.
(CASE WHEN z = 0 THEN 0.5 ELSE 0.5 + sign(z) / 2 * list_sum(list_transform(range(120), lambda k:
    exp((k + 0.5) * ln(least(z * z / 2, 40)) - least(z * z / 2, 40) - lgamma(k + 1.5))
)) END)
