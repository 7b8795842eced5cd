-- Geometric mean price change of offers present in two successive extracts, chained to a level.
WITH months AS (
  SELECT extract_month, lag(extract_month) OVER (ORDER BY extract_month) AS month_before
  FROM (SELECT DISTINCT extract_month FROM price_extracts)
),
offers AS (
  SELECT item_code, premise_code, extract_month, avg(price) AS price
  FROM price_extracts WHERE price > 0 AND isfinite(price) GROUP BY ALL
),
ratios AS (
  SELECT m.extract_month, count(old.price) AS n_offers, exp(avg(ln(new.price / old.price))) AS price_ratio
  FROM months m
  LEFT JOIN offers new ON new.extract_month = m.extract_month
  LEFT JOIN offers old ON old.extract_month = m.month_before AND old.item_code = new.item_code AND old.premise_code = new.premise_code
  GROUP BY m.extract_month
)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (ORDER BY extract_month) AS price_level FROM ratios
