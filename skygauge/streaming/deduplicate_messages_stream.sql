SELECT DISTINCT city, province, temperature, humidity, wind_speed, epoch_s FROM {{timed_messages}}
