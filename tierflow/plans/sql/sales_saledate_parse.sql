-- Sale-date text parsed to a date, a zoneless timestamp and a year.
SELECT vin, saledate, substr(saledate, 5, 11) AS saledate_extract, CASE WHEN regexp_full_match(substr(saledate, 5, 11), '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN CAST(try_strptime(substr(saledate, 5, 11), '%b %d %Y') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(substr(saledate, 5, 20), '[A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(substr(saledate, 5, 20), '%b %d %Y %H:%M:%S') END AS sale_ts,
       CAST(year(CASE WHEN regexp_full_match(substr(saledate, 5, 11), '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN CAST(try_strptime(substr(saledate, 5, 11), '%b %d %Y') AS DATE) END) AS INTEGER) AS sale_year
FROM car_sales
