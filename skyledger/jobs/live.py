"""Live warehouse tables, streamed from the event topic independently of the batch refresh."""

from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs.warehouse import Warehouse
from skyledger.operators.codec import decode_landed_events
from skyledger.sources.topics import Topic
from skyledger.streaming import live_tables

LIVE_TABLES = {
    "latest_positions": live_tables.LatestPositions,
    "daily_metrics": live_tables.DailyMetrics,
    "traffic_windows": live_tables.TrafficWindows,
    "tracking_sessions": live_tables.TrackingSessions,
    "emergency_alerts": live_tables.EmergencyAlerts,
    "feed_quality": live_tables.FeedQuality,
}


def create_live_table(
    warehouse: Warehouse, name: str, buckets: int = live_tables.POSITION_BUCKETS
) -> live_tables.LiveTable:
    """Create a table from ``LIVE_TABLES``. Alerts use the aircraft dimension; latest positions use ``buckets``."""
    extra_args = {
        live_tables.EmergencyAlerts: [warehouse.aircraft],
        live_tables.LatestPositions: [buckets],
    }
    table_class = LIVE_TABLES[name]
    return table_class(
        warehouse.spark,
        f"{warehouse.root}/live/{name}",
        *extra_args.get(table_class, []),
    )


def consume_topic(
    table: live_tables.LiveTable,
    topic: Topic,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the topic into a live table. Stops once caught up, unless a trigger ``interval`` is given."""
    return table.follow(decode_landed_events(topic.subscribe(batch_size)), interval)
