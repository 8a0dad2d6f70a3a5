"""Health of the streaming detection jobs from their per-batch timings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatewatch.config import LagPolicy


def is_late(policy: LagPolicy = LagPolicy()):
    limit = F.lit(policy.late_batches_factor) * F.col("batch_seconds").cast("long") * F.lit(1000)
    return F.coalesce(F.col("total_delay_ms") > limit, F.lit(False))


def lag_alerts(progress: DataFrame, policy: LagPolicy = LagPolicy()) -> DataFrame:
    """Late batches that raise an alert: the 1st, then every ``alert_every``-th, per job.

    Only late rows are ranked, and the ranking is per job over one narrow
    row per late batch.
    """
    late = progress.where(is_late(policy)).select("job", "run_id", "batch_id", "completed_time", "total_delay_ms")
    rank = F.row_number().over(Window.partitionBy("job").orderBy("completed_time", "run_id", "batch_id"))
    ranked = late.withColumn("late_rank", rank.cast("long"))
    return ranked.where((F.col("late_rank") - 1) % policy.alert_every == 0)


def batch_lag_summary(progress: DataFrame, policy: LagPolicy = LagPolicy()) -> DataFrame:
    """Per job: batches, empty and late batches, worst delay, runs, re-run batches and alerts.

    A batch counts as re-run when its id was already seen under a run that
    started earlier (runs are ordered by their first trigger time).
    """
    run_start = progress.groupBy("job", "run_id").agg(F.min("batch_time").alias("_run_start"))
    ids = progress.select("job", "run_id", "batch_id").distinct().join(run_start, ["job", "run_id"])
    first_run = ids.groupBy("job", "batch_id").agg(F.min("_run_start").alias("_first_start"))
    flagged = (
        progress.join(run_start, ["job", "run_id"])
        .join(first_run, ["job", "batch_id"])
        .withColumn("_rerun", F.col("_run_start") > F.col("_first_start"))
    )
    summary = flagged.groupBy("job").agg(
        F.count("*").alias("batches"),
        F.count_if(F.col("num_input_rows") == 0).alias("empty_batches"),
        F.count_if(is_late(policy)).alias("late_batches"),
        F.max("total_delay_ms").alias("max_delay_ms"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if("_rerun").alias("rerun_batches"),
    )
    alerts = lag_alerts(progress, policy).groupBy("job").agg(F.count("*").alias("alerts"))
    return summary.join(alerts, "job", "left").withColumn("alerts", F.coalesce(F.col("alerts"), F.lit(0)).cast("long"))
