-- Each trip once.
SELECT DISTINCT * FROM bike_trips
