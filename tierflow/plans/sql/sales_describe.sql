-- Count, mean, sample standard deviation, minimum and maximum per numeric column.
SELECT 'year' AS column_name, count(year) AS count, avg(year) AS mean, stddev_samp(year) AS stddev, CAST(min(year) AS DOUBLE) AS min, CAST(max(year) AS DOUBLE) AS max FROM car_sales
UNION ALL
SELECT 'condition' AS column_name, count(condition) AS count, avg(condition) AS mean, stddev_samp(condition) AS stddev, CAST(min(condition) AS DOUBLE) AS min, CAST(max(condition) AS DOUBLE) AS max FROM car_sales
UNION ALL
SELECT 'odometer' AS column_name, count(odometer) AS count, avg(odometer) AS mean, stddev_samp(odometer) AS stddev, CAST(min(odometer) AS DOUBLE) AS min, CAST(max(odometer) AS DOUBLE) AS max FROM car_sales
UNION ALL
SELECT 'mmr' AS column_name, count(mmr) AS count, avg(mmr) AS mean, stddev_samp(mmr) AS stddev, CAST(min(mmr) AS DOUBLE) AS min, CAST(max(mmr) AS DOUBLE) AS max FROM car_sales
UNION ALL
SELECT 'sellingprice' AS column_name, count(sellingprice) AS count, avg(sellingprice) AS mean, stddev_samp(sellingprice) AS stddev, CAST(min(sellingprice) AS DOUBLE) AS min, CAST(max(sellingprice) AS DOUBLE) AS max FROM car_sales
