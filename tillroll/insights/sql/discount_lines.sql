-- The least-squares line of quantity over discount per category.
-- uses: sales
SELECT category, count(*) AS order_count,
       if(count(DISTINCT discount) > 1, regr_slope(quantity, discount), NULL) AS slope,
       if(count(DISTINCT discount) > 1, regr_intercept(quantity, discount), NULL) AS intercept,
       if(count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1,
          regr_r2(quantity, discount), NULL) AS r_squared
FROM sales GROUP BY category
