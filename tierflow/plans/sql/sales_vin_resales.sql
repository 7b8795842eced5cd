-- VINs sold more than once, with the first and last dated price.
WITH dated AS (
  SELECT vin, sellingprice,
         CASE WHEN regexp_full_match(substr(saledate, 5, 11), '[A-Za-z]{3} [0-9]{2} [0-9]{4}')
              THEN CAST(try_strptime(substr(saledate, 5, 11), '%b %d %Y') AS DATE) END AS sale_date
  FROM (SELECT DISTINCT * FROM car_sales)
),
per_vin AS (
  SELECT vin, count(*) AS n_sales,
         min({'d': sale_date, 'p': sellingprice}) FILTER (WHERE sale_date IS NOT NULL) AS f,
         max({'d': sale_date, 'p': sellingprice}) FILTER (WHERE sale_date IS NOT NULL) AS l
  FROM dated GROUP BY vin
)
SELECT vin, n_sales, f.d AS first_sale_date, f.p AS first_price, l.d AS last_sale_date, l.p AS last_price,
       l.p - f.p AS price_change
FROM per_vin WHERE n_sales > 1
