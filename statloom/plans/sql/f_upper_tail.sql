-- The F density with d1 and d2 degrees of freedom, integrated from f upwards with the substitution f + exp(u).
CASE WHEN f IS NOT NULL THEN list_transform([list_sum(list_transform(range(-1400, 1401), lambda i:
    0.05 * exp(i * 0.05::DOUBLE + lgamma((d1 + d2) / 2) - lgamma(d1 / 2) - lgamma(d2 / 2) + d1 / 2 * ln(d1 / d2)
               + (d1 / 2 - 1) * ln(f + exp(i * 0.05)) - (d1 + d2) / 2 * ln(1 + d1 / d2 * (f + exp(i * 0.05))))
))], lambda tail: if(tail < 1e-12, 0, tail))[1] END
