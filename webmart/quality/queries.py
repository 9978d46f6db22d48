"""Checks, audits and profiles over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.models.events import fct_events
from webmart.models.staging import read_staged, read_staged_for_revenue, stg_events
from webmart.models.star import build_star_schema
from webmart.models.traffic import dim_traffic_source
from webmart.operators.rows import union_by_name
from webmart.quality import audits, checks, payloads, profiles, reruns, rules
from webmart.schema import SESSION_ID_COLUMNS, TRAFFIC_SOURCE_COLUMNS
from webmart.sources.deliveries import Deliveries
from webmart.sources.inputs import raw_events
from webmart.sources.tables import BAD_PAYLOADS
from webmart.sources.warehouse import Warehouse

_EVENT_IDENTITY = ("event_date", "event_timestamp", "event_name", *SESSION_ID_COLUMNS)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of every declared check on staging and the marts."""
    return checks.run_checks(
        build_star_schema(read_staged(spark, data_dir)), rules.ALL_CHECKS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged event once for every required column that is null."""
    not_null_checks = [
        check for check in rules.STAGING_CHECKS if isinstance(check, checks.NotNull)
    ]
    failing_rows = checks.get_failing_rows(
        read_staged(spark, data_dir), not_null_checks
    )
    return failing_rows.select("column_name", *_EVENT_IDENTITY, "page_location")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the marts, caused by resent events or traffic key collisions."""
    models = build_star_schema(read_staged(spark, data_dir))
    return union_by_name(
        check.offenders(models).select(
            F.lit(check.model).alias("model"),
            F.col(check.column).alias("key_value"),
            "n_records",
        )
        for check in rules.MART_CHECKS
        if isinstance(check, checks.Unique)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown event names with their counts and date ranges."""
    return rules.EVENT_NAME_CHECK.offenders(
        {"stg_events": read_staged(spark, data_dir)},
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List delivered events whose traffic source is not in the dimension built from history."""
    deliveries = Deliveries.read(spark, data_dir)
    delivered = stg_events(deliveries.events(deliveries.landed), "run_id")
    models = {
        "fct_events": fct_events(delivered, "run_id", *TRAFFIC_SOURCE_COLUMNS),
        "dim_traffic_source": dim_traffic_source(read_staged(spark, data_dir)),
    }
    return rules.EVENT_SOURCE_CHECK.offenders(models).select(
        "run_id",
        "event_date",
        "event_key",
        "traffic_source_key",
        *TRAFFIC_SOURCE_COLUMNS
    )


def check_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events with an invalid payload and return the quarantined rows."""
    invalid_events = payloads.find_invalid_payloads(raw_events(spark, data_dir))
    quarantined = Warehouse.temporary(spark).replace(BAD_PAYLOADS, invalid_events)
    return quarantined.select(*_EVENT_IDENTITY, "problem", "event_params")


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and types for each event name."""
    return payloads.payload_key_profile(raw_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per date."""
    return profiles.column_profile(raw_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag, which determines the lookback window that reloads need."""
    return profiles.late_arrival_profile(raw_events(spark, data_dir))


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash the raw events of each date."""
    return reruns.table_fingerprint(raw_events(spark, data_dir))


def compare_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery with the previous version of its date partition."""
    return reruns.compare_reruns(
        raw_events(spark, data_dir), Deliveries.read(spark, data_dir)
    )


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event fact with the session fact for each date."""
    models = build_star_schema(read_staged_for_revenue(spark, data_dir))
    return audits.reconcile_facts(models["fct_events"], models["fct_sessions"])


def session_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions that violate the tracker's rules."""
    return audits.session_integrity_audit(read_staged(spark, data_dir))


def campaign_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns whose tagged links were recorded under another traffic source."""
    return audits.campaign_tag_audit(raw_events(spark, data_dir))
