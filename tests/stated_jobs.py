"""Maps jobs to the reference SQL queries that define their full expected output."""

from milepost.plans.fleet import sql as fleet_sql
from milepost.plans.fleet.cross_check import tick_join_stream
from milepost.plans.fleet.monitors import (
    fleet_monitor_stream,
    late_data_windows_stream,
    speed_sliding_stream,
)
from milepost.plans.fleet.silence import device_silence_stream
from milepost.plans.fleet.trips import (
    trip_sessions_stream,
)
from milepost.plans.incidents import sql as incidents_sql
from milepost.plans.incidents.monitors import (
    incident_followup_stream,
    incident_monitor_stream,
    incident_warning_stream,
)
from milepost.plans.incidents.services import incident_dispatch_stream
from milepost.plans.ingest import sql as ingest_sql
from milepost.plans.ingest.landing import (
    ingest_all_topics,
    ingest_emergency_topic,
    ingest_gps_topic,
    ingest_traffic_topic,
    ingest_vehicle_topic,
    ingest_weather_topic,
)
from milepost.plans.ingest.record_tables import ingest_record_tables
from milepost.plans.ingest.variants import (
    ingest_dedup_resends,
    ingest_full_schema,
    ingest_quarantine,
)
from milepost.plans.lake import sql as lake_sql
from milepost.plans.lake.registers import device_state_upsert, incident_state_upsert
from milepost.plans.lake.storage import lake_read_back
from milepost.plans.publish import sql as publish_sql
from milepost.plans.publish.journeys import arrival_cut_stream
from milepost.plans.quality import sql as quality_sql
from milepost.plans.quality.ticks import tick_fan_in_stream
from milepost.plans.traffic import sql as traffic_sql
from milepost.plans.traffic.monitors import (
    congestion_episodes_stream,
    traffic_monitor_stream,
)
from milepost.plans.weather import sql as weather_sql
from milepost.plans.weather.alerts import air_quality_alert_stream
from milepost.plans.weather.conditions import weather_monitor_stream

STREAMING_JOBS = {
    ingest_all_topics: ingest_sql.LANDED_PER_TOPIC,
    ingest_vehicle_topic: ingest_sql.LANDED_VEHICLE_RECORDS,
    ingest_gps_topic: ingest_sql.LANDED_GPS_RECORDS,
    ingest_traffic_topic: ingest_sql.LANDED_TRAFFIC_RECORDS,
    ingest_weather_topic: ingest_sql.LANDED_WEATHER_RECORDS,
    ingest_emergency_topic: ingest_sql.LANDED_EMERGENCY_RECORDS,
    ingest_full_schema: ingest_sql.UNDECLARED_FIELDS,
    ingest_quarantine: ingest_sql.MESSAGE_VALIDATION_RESULTS,
    ingest_dedup_resends: ingest_sql.DEDUPLICATED_MESSAGES,
    ingest_record_tables: ingest_sql.LANDED_RECORDS,
    tick_fan_in_stream: quality_sql.WIDE_TICKS,
    arrival_cut_stream: publish_sql.TICKS_BEFORE_ARRIVAL,
    lake_read_back: lake_sql.TRAFFIC_TIME_RANGE,
    device_state_upsert: lake_sql.DEVICE_STATES,
    incident_state_upsert: lake_sql.INCIDENT_STATES,
    fleet_monitor_stream: fleet_sql.VEHICLE_WINDOWS,
    speed_sliding_stream: fleet_sql.SLIDING_SPEEDS,
    trip_sessions_stream: fleet_sql.TRIP_SESSIONS,
    late_data_windows_stream: fleet_sql.WINDOW_LATENESS,
    tick_join_stream: fleet_sql.SPEED_PAIRS,
    device_silence_stream: fleet_sql.SILENCES,
    traffic_monitor_stream: traffic_sql.CAMERA_WINDOWS,
    congestion_episodes_stream: traffic_sql.JAM_EPISODES,
    weather_monitor_stream: weather_sql.WEATHER_WINDOWS,
    air_quality_alert_stream: weather_sql.AIR_QUALITY_ALERTS,
    incident_monitor_stream: incidents_sql.HOURLY_REPORTS,
    incident_dispatch_stream: incidents_sql.NEAREST_STATIONS,
    incident_followup_stream: incidents_sql.FOLLOWUPS,
    incident_warning_stream: incidents_sql.WARNED_DEVICES,
}
