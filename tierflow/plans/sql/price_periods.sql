-- Distinct year and month pairs of the loaded price dates.
SELECT DISTINCT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month FROM (SELECT CAST(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS TIMESTAMP) AS d FROM price_extracts)
