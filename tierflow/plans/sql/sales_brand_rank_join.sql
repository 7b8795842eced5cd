-- Make summaries joined to ranked brands on the cleaned name.
WITH summary AS (
  SELECT upper(trim(make, ' ')) AS make, avg(sellingprice) AS avg_sellingprice,
         round(avg(sellingprice), 0) AS avg_sellingprice_rounded, min(odometer) AS min_odometer
  FROM car_sales GROUP BY upper(trim(make, ' '))
)
SELECT s.make, s.avg_sellingprice_rounded, b.Position
FROM summary s JOIN brand_ranks b ON s.make = upper(trim(b.Brand, ' '))
