SELECT count(*) AS order_count,
       if(count(DISTINCT sub_total) > 1, regr_slope(freight, sub_total), NULL) AS slope,
       if(count(DISTINCT sub_total) > 1, regr_intercept(freight, sub_total), NULL) AS intercept,
       if(count(DISTINCT sub_total) > 1, regr_r2(freight, sub_total), NULL) AS r_squared
FROM raw_order_header
WHERE sub_total < 10000 AND freight IS NOT NULL
