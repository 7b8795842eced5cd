-- Per cleaned make: mean price, rounded mean and lowest odometer.
WITH summary AS (
  SELECT upper(trim(make, ' ')) AS make, avg(sellingprice) AS avg_sellingprice,
         round(avg(sellingprice), 0) AS avg_sellingprice_rounded, min(odometer) AS min_odometer
  FROM car_sales GROUP BY upper(trim(make, ' '))
)
SELECT * FROM summary ORDER BY avg_sellingprice_rounded DESC NULLS LAST
