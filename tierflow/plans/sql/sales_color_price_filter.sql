-- White vehicles sold for at least 50,000.
SELECT * FROM car_sales WHERE color = 'white' AND sellingprice >= 50000
