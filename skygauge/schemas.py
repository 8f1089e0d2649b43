"""Explicit schemas for records and tables. Schemas are never inferred from data."""

# A place is identified by an exact, null-safe match on city and province.
PLACE_KEY = ("city", "province")
WINDOW_KEY = ("window_start", *PLACE_KEY)
TOPIC_POSITION = ("partition_id", "msg_offset")
MEASURES = ("temperature", "humidity", "wind_speed")
OBSERVATION_COLUMNS = (*PLACE_KEY, *MEASURES, "epoch_s")

# The fields of a JSON message on the topic, in the order they are written.
MESSAGE_FIELDS = {
    "city": "string",
    "province": "string",
    "temperature": "double",
    "humidity": "int",
    "wind_speed": "double",
    "timestamp": "double",
}

# The fields of a location list entry. All are strings, including the numeric ones.
LOCATION_ENTRY_SCHEMA = (
    "city string, lat string, lng string, country string, iso2 string, "
    "admin_name string, capital string, population string, population_proper string"
)

OBSERVATION_SCHEMA = (
    "city string, province string, temperature double, humidity int, "
    "wind_speed double, epoch_s double"
)

TOPIC_RECORD_SCHEMA = (
    "msg_offset bigint, partition_id bigint, topic string, "
    "msg_key binary, msg_value binary, appended_at timestamp_ntz"
)

# Schema of the dashboard table. Window bounds are local wall-clock times.
WINDOW_STATS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, city string, province string, "
    "avg_temp double, avg_wind_speed double"
)
STATS_COLUMNS = ("window_start", "window_end", *PLACE_KEY, "avg_temp", "avg_wind_speed")

TABLE_SCHEMAS = {
    "locations": f"location_id bigint, {LOCATION_ENTRY_SCHEMA}",
    "location_files": "file_id bigint, feed_id bigint, issued_at timestamp_ntz, file_text string",
    "feed_locations": "feed_id bigint, slot bigint, location_id bigint",
    "polls": "poll_id bigint, feed_id bigint, polled_at timestamp_ntz, error_text string",
    "readings": (
        "poll_id bigint, location_id bigint, temperature double, humidity double, "
        "wind_speed double, error_text string"
    ),
    "weather_messages": TOPIC_RECORD_SCHEMA,
    "observations": OBSERVATION_SCHEMA,
    "weather_stats": f"{WINDOW_STATS_SCHEMA}, batch_id bigint",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [column.split()[0] for column in schema.split(",")]
