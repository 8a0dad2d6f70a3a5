"""Anomaly detection over stored 5-minute features, or features computed from logs.

The chain is: screen rows -> window moments -> pruning and precision ->
distances -> Chebyshev tiers -> candidates and training set -> isolation
forest -> top picks -> union with threshold exceptions -> business filter
-> report. Every step is per window, and all windows run in one plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.config import ScreenPolicy
from gatewatch.functions.columns import clock_digits
from gatewatch.operators import anomaly as M
from gatewatch.operators import forest as IF
from gatewatch.operators.outputs import report_posts
from gatewatch.plans.events import add_missing
from gatewatch.plans.profiles import ip_features as ip_features_from_logs
from gatewatch.session import cut_lineage, scratch_path
from gatewatch.sources import features as S
from gatewatch.sources.tables import Tables

FEATURE_SCAN_START = "2026-03-01 22:00:00"
FEATURE_SCAN_END = "2026-03-01 23:00:00"


@dataclass
class Screen:
    """The intermediate tables of one screening run."""

    rows: DataFrame
    label: str
    keys: tuple[str, ...]
    policy: ScreenPolicy

    @cached_property
    def moments(self) -> DataFrame:
        return M.window_moments(self.rows, self.label)

    @cached_property
    def factors(self) -> DataFrame:
        return M.window_factors(self.moments, self.policy, self.label)

    @cached_property
    def distances(self) -> DataFrame:
        # Tiers, candidates and the forest all branch from the distances; a
        # reliable checkpoint computes them (and the per-window factors) once.
        return cut_lineage(M.mahalanobis_distance(self.rows, self.moments, self.factors, self.label))

    @property
    def tiers(self) -> DataFrame:
        return M.chebyshev_tiers(self.distances, self.policy, self.label)

    @property
    def candidates(self) -> DataFrame:
        return M.anomaly_candidates(self.tiers, self.moments, self.label)

    def scores(self) -> DataFrame:
        # The marked rows feed both the fit and the scoring; a reliable
        # checkpoint computes the screen once and cuts the lineage.
        marked = cut_lineage(self.candidates)
        forest = IF.fit_forest(marked.where(F.col("is_training")), self.policy, self.label, self.keys)
        return IF.isolation_scores(marked.where(F.col("is_candidate")), forest, self.label, self.keys)

    def picks(self) -> DataFrame:
        return M.top_anomalies(self.scores(), self.policy, self.label, self.keys)

    def exceptions(self) -> DataFrame:
        return M.threshold_exceptions(self.rows, self.policy)

    def confirmed(self) -> DataFrame:
        return M.confirm_suspects(self.picks(), self.exceptions(), self.rows, self.label, self.keys)


def stored_screen(spark: SparkSession, tables_dir: str, policy: ScreenPolicy = ScreenPolicy()) -> Screen:
    stored = Tables(spark, tables_dir).ip_features_5m
    return Screen(M.screen_rows(stored), "window_label", M.STORED_KEYS[1:], policy)


def feature_scan(spark: SparkSession, tables_dir: str, start: str = FEATURE_SCAN_START,
                 end: str = FEATURE_SCAN_END) -> DataFrame:
    """Stored feature rows of a range of partition labels, each with its label time."""
    return S.feature_scan(Tables(spark, tables_dir).ip_features_5m, start, end)


def traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-allowlisted stored row's share of its window's requests."""
    return stored_screen(spark, tables_dir).rows.select("window_label", "ip", "written_ms", "requests", "traffic_share")


def rebucket_features(spark: SparkSession, tables_dir: str, bucket_seconds: int = 900) -> DataFrame:
    """Screen rows summed per IP over coarser buckets."""
    return M.rebucket_features(stored_screen(spark, tables_dir).rows, bucket_seconds)


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-window means and sample covariances of the six model features."""
    return M.feature_moments(stored_screen(spark, tables_dir).moments)


def prune_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, which model features are kept."""
    return M.prune_features(stored_screen(spark, tables_dir).factors)


def mahalanobis_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mahalanobis distance of each screen row from its window's mean."""
    return stored_screen(spark, tables_dir).distances.select(
        "window_label", "ip", "written_ms", F.col("kept_features").cast("int").alias("kept_features"), "distance"
    )


def chebyshev_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chebyshev tier of each screen row."""
    return stored_screen(spark, tables_dir).tiers.select("window_label", "ip", "written_ms", "distance", "tier")


def anomaly_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model candidates and training rows per window."""
    return stored_screen(spark, tables_dir).candidates.select(
        "window_label", "ip", "written_ms", "tier", "is_candidate", "is_training"
    )


def normal_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean feature vector of each window's normal rows."""
    return M.normal_centroid(stored_screen(spark, tables_dir).tiers)


def threshold_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen rows breaking the fixed request-per-API or account-per-device thresholds."""
    return stored_screen(spark, tables_dir).exceptions().select(
        "window_label", "ip", "written_ms", "requests_per_api", "uids_per_udid"
    )


def statistical_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspects found without the model: Chebyshev candidates and threshold exceptions."""
    screen = stored_screen(spark, tables_dir)
    marked = screen.candidates.withColumn("is_exception", M.is_exception(screen.policy))
    return marked.where(F.col("is_candidate") | F.col("is_exception")).select(
        "window_label", "ip", "written_ms", "tier", "distance", "is_candidate", "is_exception"
    )


def isolation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation-forest scores of each window's candidates (lower is more anomalous)."""
    return stored_screen(spark, tables_dir).scores()


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-scoring candidates of each window."""
    return stored_screen(spark, tables_dir).picks().select("window_label", "ip", "written_ms", "score", "pick_rank")


def confirm_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model picks and threshold exceptions that pass the business filter."""
    return stored_screen(spark, tables_dir).confirmed().select(
        "window_label", "ip", "written_ms", *[c for c in M.REPORT_COLUMNS if c != "ip"]
    )


def write_report(report: DataFrame, path: str) -> None:
    """Archive report records as JSON, one folder per window.

    The whole archive is replaced; a window with no suspects writes nothing.
    """
    (
        report.withColumn("window", clock_digits(F.col("start"), 12))
        .select("window", "record")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("window").text(path)
    )


def anomaly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confirmed suspects as JSON report records, archived per window."""
    report = cut_lineage(M.anomaly_report(stored_screen(spark, tables_dir).confirmed()))
    write_report(report, out_dir or scratch_path(spark, "anomaly-report"))
    return report


POST_KEY = ["endpoint", "start", "ip"]
POST_SCHEMA = "endpoint string, ip string, record string, start timestamp_ntz"


def post_report(report: DataFrame, targets: DataFrame, path: str) -> None:
    """Add a post of each record for every operations target to the table at ``path``, but none for a window and IP posted before."""
    posts = report_posts(report, targets).dropDuplicates(POST_KEY)
    add_missing(posts, path, POST_SCHEMA, POST_KEY, ["start"])


def anomaly_detection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole anomaly job over the stored features: screen, score, confirm, archive the report and post it.

    Posts are kept under ``<out_dir>/outbox``. A rerun posts only windows and IPs that were not posted before.
    """
    out = out_dir or scratch_path(spark, "anomaly-detection")
    report = anomaly_report(spark, tables_dir, f"{out}/report")
    post_report(report, Tables(spark, tables_dir).callback_targets, f"{out}/outbox")
    return report


def log_distance_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistical screen applied to features computed straight from the logs."""
    rows = ip_features_from_logs(spark, tables_dir).where(~F.col("allowlisted"))
    screen = Screen(rows, "window_start", ("ip",), ScreenPolicy())
    return screen.tiers.select(
        "window_start", "ip", F.col("kept_features").cast("int").alias("kept_features"), "distance", "tier"
    )

