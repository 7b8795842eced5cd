-- The ten highest-priced sales, ties broken by the other columns.
SELECT * FROM car_sales ORDER BY sellingprice DESC NULLS LAST, year NULLS FIRST, make NULLS FIRST, model NULLS FIRST, trim NULLS FIRST, body NULLS FIRST, transmission NULLS FIRST, vin NULLS FIRST, state NULLS FIRST, condition NULLS FIRST, odometer NULLS FIRST, color NULLS FIRST, interior NULLS FIRST, seller NULLS FIRST, mmr NULLS FIRST, saledate NULLS FIRST LIMIT 10
