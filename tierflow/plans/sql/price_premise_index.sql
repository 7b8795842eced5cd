-- Mean ratio of each premise's prices to the mean price of the same item in the same extract month.
WITH reference AS (
  SELECT extract_month, item_code, avg(price) AS reference_price FROM price_extracts GROUP BY ALL
)
SELECT premise_code, count(price) FILTER (reference_price <> 0) AS n_prices,
  avg(price / reference_price) FILTER (reference_price <> 0) AS price_index
FROM price_extracts JOIN reference USING (extract_month, item_code) GROUP BY premise_code
