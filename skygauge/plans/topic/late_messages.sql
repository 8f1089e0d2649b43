SELECT partition_id, msg_offset, city, province, local_time AS event_time, window_end, watermark
FROM {{delivered_messages}}
WHERE is_late
