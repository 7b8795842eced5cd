-- Monthly mean selling price per cleaned make.
SELECT make, CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       count(*) AS n_sales, avg(sellingprice) AS avg_sellingprice
FROM (SELECT upper(trim(make, ' ')) AS make, CASE WHEN regexp_full_match(substr(saledate, 5, 11), '[A-Za-z]{3} [0-9]{2} [0-9]{4}') THEN CAST(try_strptime(substr(saledate, 5, 11), '%b %d %Y') AS DATE) END AS sale_date, sellingprice FROM car_sales)
WHERE sale_date IS NOT NULL
GROUP BY make, year(sale_date), month(sale_date)
