"""Profile and feature queries over one data set's event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch import config
from gatewatch.operators import profiles as P
from gatewatch.plans.events import EventStore, topic_events
from gatewatch.sources.tables import Tables


def _gateway(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    tables = Tables(spark, tables_dir)
    return tables, topic_events(EventStore.events(tables), config.GATEWAY)


def active_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway IPs with more than five requests in a 30-second window."""
    return P.active_ips(_gateway(spark, tables_dir)[1])


def api_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per flagged API of active gateway and media IPs per 30-second window."""
    return P.api_breakdown(EventStore.events(Tables(spark, tables_dir)))


def unknown_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and unknown device ids per gateway IP and 30-second window."""
    tables, gw = _gateway(spark, tables_dir)
    return P.unknown_devices(gw, tables.device_pool)


def gateway_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of active gateway IPs per 30-second window."""
    tables, gw = _gateway(spark, tables_dir)
    return P.gateway_profile(gw, tables.device_pool, config.SLOW_WINDOW_SECONDS)


def gateway_profile_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of active gateway IPs per 2-second window."""
    tables, gw = _gateway(spark, tables_dir)
    return P.gateway_profile(gw, tables.device_pool, config.FAST_WINDOW_SECONDS)


def login_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts, successes, failures and failure rate per IP and 30-second window."""
    events = EventStore.events(Tables(spark, tables_dir))
    return P.login_profile(topic_events(events, config.LOGIN))


def media_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of active media IPs per 30-second window."""
    events = EventStore.events(Tables(spark, tables_dir))
    return P.media_profile(topic_events(events, config.MEDIA))


def ip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen-column feature row of every gateway IP and 5-minute window."""
    tables, gw = _gateway(spark, tables_dir)
    return P.ip_features(gw, tables.device_pool)


def unknown_device_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct gateway devices missing from the day's pool, per 5-minute window."""
    tables, gw = _gateway(spark, tables_dir)
    return P.unknown_device_rate(gw, tables.device_pool)


def topic_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct IPs and active IPs per topic and 30-second window."""
    return P.topic_window_totals(EventStore.events(Tables(spark, tables_dir)))


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest gateway IPs per 5-minute window."""
    return P.top_talkers(_gateway(spark, tables_dir)[1])


def approx_gateway_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active gateway profiles with sketched distinct counts."""
    return P.approx_gateway_profile(_gateway(spark, tables_dir)[1])


def approx_ip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway feature rows with sketched distinct counts."""
    return P.approx_ip_features(_gateway(spark, tables_dir)[1])


def approx_window_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and sketched distinct IPs per topic and 30-second window."""
    return P.approx_window_ips(EventStore.events(Tables(spark, tables_dir)))
