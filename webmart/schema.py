"""The raw event schema and the column names shared across layers."""

from collections.abc import Mapping

# Schema of a landing file. It excludes the date, which comes from the partition directory name.
FILE_COLUMNS = {
    "event_timestamp": "bigint",
    "event_name": "string",
    "user_pseudo_id": "string",
    "ga_session_id": "bigint",
    "session_engaged": "bigint",
    "device_category": "string",
    "operating_system": "string",
    "browser": "string",
    "country": "string",
    "traffic_source_source": "string",
    "traffic_source_medium": "string",
    "traffic_source_campaign": "string",
    "event_params": "string",
}
RAW_COLUMNS = {**FILE_COLUMNS, "event_date": "date"}

# The event names that the tracker may send.
EVENT_NAMES = (
    "session_start",
    "page_view",
    "scroll",
    "add_to_cart",
    "begin_checkout",
    "purchase",
)

VISITOR_ID = "user_pseudo_id"
# Session IDs are not unique across visitors, so sessions need a composite key.
SESSION_ID_COLUMNS = (VISITOR_ID, "ga_session_id")
TRAFFIC_SOURCE_COLUMNS = ("source", "medium", "campaign")
DEVICE_GEO_COLUMNS = ("device_category", "operating_system", "browser", "country")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
