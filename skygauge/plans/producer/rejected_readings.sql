SELECT poll_id, location_id, temperature, humidity, wind_speed, reason
FROM {{screened_readings}}
WHERE reason IS NOT NULL
