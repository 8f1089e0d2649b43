"""Registry of the views and jobs that the CLI can run by name."""

from skygauge.plans.climate.heat import (
    feels_like_daily,
    heat_spells,
    population_weighted_temperature,
)
from skygauge.plans.climate.sketches import (
    approx_reporting_places,
    approx_temperature_quantiles,
)
from skygauge.plans.climate.temperatures import diurnal_profile, hourly_series_filled
from skygauge.plans.climate.wind import wind_force_histogram
from skygauge.plans.dashboard.overviews import (
    daily_top_places,
    latest_conditions_map,
    province_rollup,
)
from skygauge.plans.dashboard.series import chart_series, moving_averages
from skygauge.plans.gazetteer.editions import load_location_files, location_list_changes
from skygauge.plans.gazetteer.lists import feed_list_audit
from skygauge.plans.gazetteer.updates import upsert_locations
from skygauge.plans.gazetteer.validation import validate_locations
from skygauge.plans.models.daily_cycle import daily_cycle_fit
from skygauge.plans.models.forecast import next_hour_forecast
from skygauge.plans.models.humidity import impute_humidity
from skygauge.plans.models.zones import climate_zones
from skygauge.plans.producer.health import (
    feed_cadence,
    feed_clock_offsets,
    feed_outages,
    provider_error_kinds,
)
from skygauge.plans.producer.publishing import (
    poll_outcomes,
    publish_observations,
    rejected_readings,
)
from skygauge.plans.quality.curation import curate_observations
from skygauge.plans.quality.faults import frozen_temperatures, temperature_spikes
from skygauge.plans.quality.profiles import observation_quality_profile, place_coverage
from skygauge.plans.quality.spellings import place_name_variants
from skygauge.plans.spatial.anomalies import neighbour_check
from skygauge.plans.spatial.interpolation import estimate_unobserved_locations
from skygauge.plans.spatial.regions import heat_regions, location_clusters
from skygauge.plans.stats.backfill import (
    merge_backfill_into_stats,
    window_averages_backfill,
)
from skygauge.plans.stats.export import stats_to_database
from skygauge.plans.stats.reconciliation import reconcile_stats, stored_batch_audit
from skygauge.plans.stats.retention import compact_stats, downsample_old_stats
from skygauge.plans.topic.decoding import decode_messages, message_schema_drift
from skygauge.plans.topic.lateness import (
    late_messages,
    late_window_corrections,
    watermark_delay_losses,
)
from skygauge.plans.topic.recovery import recover_dead_letters
from skygauge.plans.topic.republishing import republish_archive
from skygauge.plans.topic.transport import ingest_lag_profile, topic_offset_gaps
from skygauge.streaming.alerts import (
    ZScoreOutliers,
    ReportingGaps,
    WindEpisodes,
    departures_from_normal_stream,
    silent_places_stream,
    wind_alerts_stream,
)
from skygauge.streaming.archiving import (
    Archive,
    DeadLetters,
    DistinctMessages,
    archive_topic_stream,
    dead_letter_messages,
    deduplicate_messages_stream,
)
from skygauge.streaming.consumer import (
    ClosedWindows,
    closed_windows_stream,
    window_averages_restart,
    window_averages_stream,
    window_revisions_stream,
)
from skygauge.streaming.progress import delivery_progress
from skygauge.streaming.service import readings_to_stats
from skygauge.streaming.summaries import (
    CurrentConditions,
    DailySummary,
    ProvinceMinuteStats,
    SlidingAverages,
    current_conditions_stream,
    incremental_daily_summary,
    province_minutes_stream,
    sliding_averages_stream,
)
from skygauge.streaming.traffic import HeavyHitters, dominant_places_stream

# Streaming views over a live topic. Each is constructed with ``(spark, out_dir)``.
VIEWS = {
    "archive": Archive,
    "closed-windows": ClosedWindows,
    "current-conditions": CurrentConditions,
    "daily-summary": DailySummary,
    "dead-letters": DeadLetters,
    "departures": ZScoreOutliers,
    "distinct-messages": DistinctMessages,
    "dominant-places": HeavyHitters,
    "province-minutes": ProvinceMinuteStats,
    "silences": ReportingGaps,
    "sliding-averages": SlidingAverages,
    "wind-episodes": WindEpisodes,
}

# Jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.
JOBS = (
    publish_observations,
    poll_outcomes,
    rejected_readings,
    feed_outages,
    feed_cadence,
    feed_clock_offsets,
    provider_error_kinds,
    window_averages_stream,
    window_revisions_stream,
    window_averages_restart,
    readings_to_stats,
    dead_letter_messages,
    delivery_progress,
    archive_topic_stream,
    incremental_daily_summary,
    closed_windows_stream,
    sliding_averages_stream,
    deduplicate_messages_stream,
    current_conditions_stream,
    wind_alerts_stream,
    province_minutes_stream,
    departures_from_normal_stream,
    silent_places_stream,
    dominant_places_stream,
    decode_messages,
    late_messages,
    late_window_corrections,
    recover_dead_letters,
    republish_archive,
    topic_offset_gaps,
    ingest_lag_profile,
    watermark_delay_losses,
    message_schema_drift,
    load_location_files,
    validate_locations,
    upsert_locations,
    location_list_changes,
    feed_list_audit,
    stats_to_database,
    window_averages_backfill,
    compact_stats,
    merge_backfill_into_stats,
    reconcile_stats,
    stored_batch_audit,
    downsample_old_stats,
    latest_conditions_map,
    chart_series,
    province_rollup,
    daily_top_places,
    moving_averages,
    place_coverage,
    observation_quality_profile,
    frozen_temperatures,
    temperature_spikes,
    place_name_variants,
    curate_observations,
    hourly_series_filled,
    diurnal_profile,
    feels_like_daily,
    population_weighted_temperature,
    wind_force_histogram,
    approx_temperature_quantiles,
    approx_reporting_places,
    heat_spells,
    estimate_unobserved_locations,
    neighbour_check,
    location_clusters,
    heat_regions,
    climate_zones,
    daily_cycle_fit,
    next_hour_forecast,
    impute_humidity,
)
