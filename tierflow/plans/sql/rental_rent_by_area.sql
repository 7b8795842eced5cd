-- Parsed monthly rent summarised per listing location.
WITH parsed AS (
  SELECT location,
         CASE WHEN regexp_full_match(monthly_rent, 'RM [0-9]+( [0-9]+)* per month')
              THEN TRY_CAST(replace(regexp_extract(monthly_rent, 'RM ([0-9 ]+) per month', 1), ' ', '') AS BIGINT) END AS rent
  FROM rental_listings
)
SELECT location, count(*) AS n_listings, count(rent) AS n_priced, quantile_cont(rent, 0.5) AS median_rent, max(rent) AS max_rent
FROM parsed GROUP BY location
