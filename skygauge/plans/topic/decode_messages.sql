SELECT
    partition_id, msg_offset, city, province, temperature, humidity, wind_speed, epoch_s, event_time
FROM {{decoded_messages}}
