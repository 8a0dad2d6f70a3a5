"""Fixed vocabulary and default policy values of the detection jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Envelope types of the three log families.
GATEWAY = "gateway_access"
LOGIN = "uic_login"
MEDIA = "media_access"
TOPICS = (GATEWAY, LOGIN, MEDIA)

# Substring that marks an API as served by the login service; such an API
# counts as both a login API and a sensitive one.
LOGIN_SERVICE_MARKER = "/xxxx/xxxxx"

# User agent of the web proxy; its requests carry the device id in params.
WEB_PROXY_AGENT = "mall/nodejs"

# Prefix of iOS app agents, whose agents carry per-session tokens.
IOS_AGENT_PREFIX = "Mall_iPhone"

# Per-session agent token prefixes removed from iOS device fingerprints.
SESSION_TOKEN_PREFIXES = ("sid", "ts")

# Exact client_type values counted in the feature table.
CLIENT_TYPES = ("iphone", "android", "web", "h5")

# Log lines carry local wall-clock time; the shipper stamps UTC.
LOCAL_UTC_OFFSET_HOURS = 8
# How far a log line's own time may stray from its shipping time.
MAX_CLOCK_SKEW_SECONDS = 600

# Gateway and media IPs need strictly more than this many requests in a window.
MIN_ACTIVE_REQUESTS = 5
# Unknown devices are only looked up when an IP shows more udids than this.
UNKNOWN_DEVICE_GATE = 2

# Site label put on incident reports.
DEFAULT_SITE = "idc-b"

# Block lifetimes at the enforcement targets.
EDGE_BLOCK_TTL_SECONDS = 3600
LOGIN_BLOCK_TTL_SECONDS = 86400

# Feature window used by the feature job and the anomaly screen.
FEATURE_WINDOW_SECONDS = 300
FAST_WINDOW_SECONDS = 2
SLOW_WINDOW_SECONDS = 30

# The six anomaly-model features, in their fixed order.
MODEL_FEATURES = (
    "qps",
    "sensitive_count",
    "unknown_udid_count",
    "sensitive_ratio",
    "uids_per_udid",
    "requests_per_api",
)


@dataclass(frozen=True)
class ScreenPolicy:
    """Thresholds of the statistical anomaly screen and its follow-up filters."""

    p_step: float = 0.005
    outlier_fraction: float = 0.01
    outlier_minimum: int = 20
    uncertain_fraction: float = 0.15
    uncertain_minimum: int = 50
    residual_tolerance: float = 1e-9
    # Threshold exceptions that catch what the model misses.
    max_requests_per_api: float = 100.0
    max_uids_per_udid: float = 10.0
    # Isolation forest and pick size.
    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.01
    pick_multiplier: float = 3.0
    max_picks: int = 30
    seed: int = 20170401


@dataclass(frozen=True)
class LagPolicy:
    """When a streaming batch counts as late, and how often to alert."""

    late_batches_factor: int = 10
    alert_every: int = 500
