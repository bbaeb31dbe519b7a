"""Registry of all jobs that run on a data directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.ingest import inspection, lander, messages, producer, responses
from kerbside.learning import delays, demand, notices, run_times
from kerbside.network import importance, reach, walking
from kerbside.plans import backfill, chain, release
from kerbside.quality import dimension_audits, feed_audits, landing_audits, suite
from kerbside.reports import coverage, dashboards, estimates, notice_stops, statuses
from kerbside.service import adherence, calls, hops, journeys, predictions, waits
from kerbside.streaming import disruptions, vehicles, windows
from kerbside.streaming import predictions as live_predictions
from kerbside.streaming import staging as live_staging
from kerbside.warehouse import marts, staging, upkeep

Job = Callable[[SparkSession, str], DataFrame]

_ALL: list[Job] = [
    inspection.arrival_responses,
    inspection.status_responses,
    inspection.stop_responses,
    inspection.keep_objects,
    inspection.flatten_timing,
    inspection.conform_columns,
    inspection.fill_defaults,
    inspection.explode_statuses,
    inspection.default_reason,
    inspection.project_stops,
    inspection.first_seen_stops,
    inspection.load_ndjson,
    inspection.batch_counts,
    lander.land_topics,
    lander.landing_lineage,
    messages.decode_messages,
    producer.publish_arrivals,
    producer.publish_line_status,
    producer.publish_stop_points,
    producer.producer_stream,
    producer.encode_messages,
    responses.tracked_lines,
    backfill.load_arrivals_history,
    backfill.load_status_snapshot,
    backfill.load_stops_snapshot,
    backfill.incremental_load,
    backfill.replay_quarantine,
    chain.feeds_to_marts,
    release.publish_marts,
    release.catalog_models,
    marts.arrivals_enriched,
    marts.line_health,
    marts.disrupted_arrivals,
    marts.fct_arrivals,
    marts.minutes_to_arrival,
    marts.dim_lines,
    marts.dim_stoppoints,
    marts.busiest_stations,
    marts.active_stops,
    marts.time_to_station,
    marts.line_delays,
    staging.stg_arrivals,
    staging.stg_line_status,
    staging.stg_stoppoints,
    upkeep.fact_merge,
    upkeep.stop_dimension_upsert,
    upkeep.history_compaction,
    feed_audits.feed_health,
    feed_audits.payload_field_drift,
    feed_audits.poll_gaps,
    feed_audits.feed_latency,
    feed_audits.join_loss_audit,
    dimension_audits.line_name_history,
    dimension_audits.station_name_variants,
    dimension_audits.stop_conflicts,
    landing_audits.topic_delivery_audit,
    landing_audits.landing_rejects,
    landing_audits.landing_offset_audit,
    suite.quality_report,
    suite.source_freshness,
    suite.check_unique,
    suite.check_not_null,
    suite.check_accepted_values,
    coverage.line_stop_bridge,
    coverage.line_overlap,
    dashboards.station_congestion_index,
    dashboards.line_wait_rollup,
    dashboards.arrival_map_cells,
    estimates.approx_active_counts,
    estimates.approx_wait_quantiles,
    estimates.approx_frequent_stations,
    estimates.approx_rolling_vehicles,
    statuses.line_status_history,
    statuses.hourly_line_disruptions,
    statuses.arrivals_status_asof,
    statuses.disruption_impact,
    notice_stops.notice_stop_links,
    calls.stop_calls,
    hops.segment_run_times,
    hops.slow_hop_incidents,
    journeys.vehicle_journeys,
    journeys.peak_fleet,
    journeys.route_patterns,
    adherence.route_adherence,
    predictions.prediction_accuracy,
    predictions.vanished_predictions,
    predictions.departure_boards,
    predictions.average_delay_per_line,
    waits.headway_regularity,
    waits.transfer_waits,
    disruptions.stream_status_changes,
    disruptions.stream_disrupted_arrivals,
    live_predictions.stream_live_predictions,
    live_predictions.stream_delay_alerts,
    live_staging.late_data_refresh,
    vehicles.stream_vehicle_positions,
    vehicles.stream_vehicle_sessions,
    windows.stream_line_windows,
    windows.stream_busiest_stations,
    importance.stop_rank,
    importance.critical_stops,
    reach.network_components,
    reach.travel_time_to_hub,
    reach.earliest_reach,
    reach.rides_from_busiest_stop,
    walking.nearby_stops,
    walking.interchange_clusters,
    delays.learn_arrival_correction,
    delays.learn_late_risk,
    demand.cluster_stop_profiles,
    demand.forecast_line_arrivals,
    notices.learn_severity_from_reason,
    notices.disruption_topics,
    run_times.learn_run_times,
]

JOBS = {job.__name__: job for job in _ALL}
