-- Sales whose colour and selling price are both present.
SELECT * FROM car_sales WHERE color IS NOT NULL AND sellingprice IS NOT NULL
