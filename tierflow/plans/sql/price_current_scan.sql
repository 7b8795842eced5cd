-- Every loaded extract row with its date as a UTC midnight timestamp.
SELECT timezone('UTC', CAST(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS TIMESTAMP)) AS date, premise_code, item_code, price FROM price_extracts
