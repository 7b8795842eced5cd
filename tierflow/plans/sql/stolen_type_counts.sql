-- Stolen vehicles with a known theft date per vehicle type.
SELECT vehicle_type, count(date_stolen) AS total_stolen FROM stolen_vehicles GROUP BY vehicle_type
