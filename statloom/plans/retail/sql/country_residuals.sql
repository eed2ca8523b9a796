SELECT test AS response, invoice, stock_code, country, value AS observed,
       if(abs(fitted) <= 1e-9, 0, fitted) AS fitted, if(abs(residual) <= 1e-9, 0, residual) AS residual
FROM (${country_observations})
