"""Definitions of all warehouse tables."""

from webmart.schema import RAW_COLUMNS
from webmart.sources.warehouse import Table

RAW_EVENTS = Table("raw", "events", RAW_COLUMNS, "event_date", from_scan=True)
FEED_EVENTS = Table(
    "raw",
    "feed_events",
    {"feed": "string", **RAW_COLUMNS},
    "event_date",
    from_scan=True,
)
SAMPLED_EVENTS = Table("raw", "sampled_events", RAW_COLUMNS, "event_date")

FCT_EVENTS = Table(
    "marts",
    "fct_events",
    {
        "event_key": "string",
        "session_key": "string",
        "traffic_source_key": "string",
        "event_date": "date",
        "event_at": "timestamp",
        "event_name": "string",
        "user_pseudo_id": "string",
        "ga_session_id": "bigint",
        "page_location": "string",
        "page_title": "string",
        "event_value": "double",
        "currency": "string",
    },
    "event_date",
    from_scan=True,
)
FCT_UNIQUE_EVENTS = Table(
    "marts",
    "fct_unique_events",
    {**FCT_EVENTS.columns, "copies": "bigint"},
    "event_date",
    from_scan=True,
)
FCT_MERGED_EVENTS = Table(
    "marts",
    "fct_merged_events",
    {**FCT_EVENTS.columns, "last_run_id": "bigint"},
    "event_date",
)
FCT_EVENT_PARAMS = Table(
    "marts",
    "fct_event_params",
    {
        "event_key": "string",
        "event_date": "date",
        "event_name": "string",
        "param_path": "string",
        "json_type": "string",
        "text_value": "string",
        "number_value": "double",
        "user_pseudo_id": "string",
    },
    "event_date",
    from_scan=True,
)
FCT_SESSIONS = Table(
    "marts",
    "fct_sessions",
    {
        "session_key": "string",
        "user_pseudo_id": "string",
        "ga_session_id": "bigint",
        "session_date": "date",
        "session_start_at": "timestamp",
        "session_end_at": "timestamp",
        "event_count": "bigint",
        "is_engaged": "bigint",
        "landing_page": "string",
        "source": "string",
        "medium": "string",
        "campaign": "string",
        "purchases": "bigint",
        "revenue": "double",
        "traffic_source_key": "string",
    },
    "session_date",
    sort_by=["ga_session_id"],
)
SESSION_DAYS = Table(
    "marts",
    "session_days",
    {
        "user_pseudo_id": "string",
        "ga_session_id": "bigint",
        "event_date": "date",
        "session_start_at": "timestamp",
        "session_end_at": "timestamp",
        "event_count": "bigint",
        "is_engaged": "bigint",
        "first_page": "struct<event_at:timestamp,page_location:string>",
        "first_touch": "struct<event_at:timestamp,source:string,medium:string,campaign:string>",
        "purchases": "bigint",
        "revenue": "double",
    },
    "event_date",
    sort_by=["ga_session_id"],
)
DIM_TRAFFIC_SOURCE = Table(
    "marts",
    "dim_traffic_source",
    {
        "traffic_source_key": "string",
        "source": "string",
        "medium": "string",
        "campaign": "string",
        "channel_group": "string",
    },
)
TRAFFIC_DAYS = Table(
    "marts",
    "traffic_days",
    {
        "event_date": "date",
        "source": "string",
        "medium": "string",
        "campaign": "string",
    },
    "event_date",
)
DIM_TRAFFIC_HISTORY = Table(
    "marts",
    "dim_traffic_history",
    {
        **DIM_TRAFFIC_SOURCE.columns,
        "first_seen": "date",
        "last_seen": "date",
        "added_by_run": "bigint",
    },
    "channel_group",
)
DIM_VISITOR = Table(
    "marts",
    "dim_visitor",
    {
        "user_pseudo_id": "string",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
        "source": "string",
        "medium": "string",
        "campaign": "string",
        "channel_group": "string",
        "sessions": "bigint",
        "engaged": "bigint",
        "active_days": "bigint",
        "purchases": "bigint",
        "revenue": "double",
    },
)
DIM_PAGE = Table(
    "marts",
    "dim_page",
    {
        "page": "string",
        "host": "string",
        "path": "string",
        "title": "string",
        "url_variants": "bigint",
        "views": "bigint",
        "first_seen": "date",
        "last_seen": "date",
    },
)
DAILY_REACH = Table(
    "marts",
    "daily_reach",
    {
        "event_date": "date",
        "channel_group": "string",
        "events": "bigint",
        "audience": "binary",
    },
)

REJECTED_EVENTS = Table("quarantine", "events", RAW_COLUMNS, "event_date")
UNKEYED_EVENTS = Table("quarantine", "unkeyed_events", FCT_EVENTS.columns)
BAD_PAYLOADS = Table("quarantine", "payloads", {**RAW_COLUMNS, "problem": "string"})
BAD_DUMP_LINES = Table(
    "quarantine",
    "dump_lines",
    {
        "line_id": "bigint",
        "event_date": "date",
        "status": "string",
        "line_text": "string",
    },
)

CHECK_RESULTS = Table(
    "audit",
    "check_results",
    {
        "model": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "quarantined": "bigint",
    },
)
CHECK_RESULTS_HISTORY = Table(
    "audit", "earlier_check_results", {**CHECK_RESULTS.columns, "before_run": "date"}
)
CHECK_COUNTS = Table(
    "audit",
    "check_tallies",
    {
        "model": "string",
        "day": "date",
        "check": "string",
        "value": "string",
        "rows": "bigint",
    },
)
COUNTED_DATES = Table(
    "audit", "tallied_dates", {"model": "string", "day": "date", "version": "bigint"}
)
PENDING_SESSIONS = Table(
    "audit", "pending_sessions", {"user_pseudo_id": "string", "ga_session_id": "bigint"}
)
REFRESHED_DATES = Table(
    "audit", "refreshed_dates", {"event_date": "date", "version": "bigint"}
)
STARTED_LOADS = Table(
    "audit", "loads_begun", {"run_id": "bigint", "rows_before": "bigint"}
)
LOAD_LOG = Table(
    "audit",
    "load_log",
    {
        "run_id": "bigint",
        "run_date": "date",
        "status": "string",
        "rows_deleted": "bigint",
        "rows_loaded": "bigint",
        "table_rows": "bigint",
    },
)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
