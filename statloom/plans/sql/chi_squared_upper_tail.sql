-- The chi-squared density with df degrees of freedom, integrated from x upwards with the substitution x + exp(u).
CASE WHEN x IS NOT NULL AND df > 0 THEN list_transform([list_sum(list_transform(range(-1400, 401), lambda i:
    0.05 * exp(i * 0.05::DOUBLE - lgamma(df / 2) - df / 2 * ln(2)
               + (df / 2 - 1) * ln(x + exp(i * 0.05)) - (x + exp(i * 0.05)) / 2)
))], lambda tail: if(tail < 1e-12, 0, tail))[1] END
