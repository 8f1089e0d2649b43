-- The newest stored row of each window and place.
SELECT * FROM weather_stats
QUALIFY row_number() OVER (PARTITION BY window_start, city, province ORDER BY batch_id DESC) = 1
