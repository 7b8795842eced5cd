-- Mean price per item and extract month, and its change from the previous month.
WITH monthly AS (
  SELECT item_code, extract_month, count(price) AS n_prices, avg(price) AS avg_price
  FROM price_extracts GROUP BY item_code, extract_month
)
SELECT item_code, extract_month, n_prices, avg_price,
       lag(avg_price) OVER (PARTITION BY item_code ORDER BY extract_month) AS prev_avg_price,
       avg_price - lag(avg_price) OVER (PARTITION BY item_code ORDER BY extract_month) AS change
FROM monthly
