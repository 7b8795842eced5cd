-- The 2025-02 extract with the first extract's columns and types.
SELECT timezone('UTC', CAST(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS TIMESTAMP)) AS date, premise_code, item_code, price FROM price_extracts WHERE extract_month = '2025-02'
