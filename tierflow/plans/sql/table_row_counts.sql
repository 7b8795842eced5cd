-- Row count of every input table.
SELECT 'weather_responses' AS table_name, count(*) AS row_count FROM weather_responses
UNION ALL
SELECT 'weather_locations' AS table_name, count(*) AS row_count FROM weather_locations
UNION ALL
SELECT 'traffic_responses' AS table_name, count(*) AS row_count FROM traffic_responses
UNION ALL
SELECT 'car_sales' AS table_name, count(*) AS row_count FROM car_sales
UNION ALL
SELECT 'brand_ranks' AS table_name, count(*) AS row_count FROM brand_ranks
UNION ALL
SELECT 'price_extracts' AS table_name, count(*) AS row_count FROM price_extracts
UNION ALL
SELECT 'campaign_responses' AS table_name, count(*) AS row_count FROM campaign_responses
UNION ALL
SELECT 'stolen_vehicles' AS table_name, count(*) AS row_count FROM stolen_vehicles
UNION ALL
SELECT 'rental_listings' AS table_name, count(*) AS row_count FROM rental_listings
