"""Queries on metric samples: values, rates, dashboard panels and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions import metrics
from curbside.jobs import monitoring
from curbside.operators import alerts, panels, series, signals
from curbside.operators.alert_rules import DATABASE_RULES, SYNC_RULES
from curbside.schemas import SERIES_KEYS
from curbside.sources.warehouse import Warehouse


def metric_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value of each series and whether it is current."""
    return series.get_current_values(_read_samples(spark, folder))


def metric_label_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Select the samples for three dashboard panels by metric name, job pattern and label."""
    return signals.selected_samples(
        _read_samples(spark, folder),
        [panels.DATABASE_CPU, panels.IDLE_CPU, panels.SQL_MEMORY],
    )


def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's hourly increase, accounting for resets and gaps."""
    return series.compute_hourly_increase(_read_counter_samples(spark, folder))


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's five-minute rate at 15-second steps."""
    rate = metrics.rate(col("values"), series.LOOKBACK)
    windows = series.build_counter_windows(
        _read_counter_samples(spark, folder), series.SCRAPE_INTERVAL
    )
    return windows.select(*SERIES_KEYS, "eval_time", rate.alias("rate"), "samples")


def counter_rate_extrapolated(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's five-minute rate at one-minute steps, extrapolated to the window boundaries."""
    rate = metrics.extrapolated_rate(
        col("times"), col("values"), col("tick"), series.LOOKBACK
    )
    return series.build_counter_windows(_read_counter_samples(spark, folder)).select(
        *SERIES_KEYS, "eval_time", rate.alias("rate")
    )


def counter_irate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's instant rate from its last two samples, at one-minute steps."""
    return series.build_counter_windows(_read_counter_samples(spark, folder)).select(
        *SERIES_KEYS,
        "eval_time",
        metrics.instant_rate(col("times"), col("values")).alias("instant_rate"),
        metrics.ends_with_reset(col("values")).alias("was_reset"),
    )


def system_cpu_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-host and fleet-wide CPU usage for each minute."""
    return panels.cpu_usage(_read_samples(spark, folder))


def system_memory_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute memory usage per host and minute."""
    return panels.memory_usage(_read_samples(spark, folder))


def database_process_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CPU and memory usage per database process and minute."""
    return panels.database_process_usage(_read_samples(spark, folder))


def database_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute query rates, connection counts and document operation rates per database and minute."""
    return panels.database_activity(_read_samples(spark, folder))


def disk_io_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bytes read and written per second for each disk."""
    return panels.disk_io(_read_samples(spark, folder))


def sync_status_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published row counts, mismatch and status color per site and minute."""
    return panels.sync_status(_read_samples(spark, folder))


def dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all 13 dashboard panels for the last 15 minutes and return the panels table."""
    warehouse = Warehouse(spark, folder).trial()
    monitoring.refresh_dashboard(warehouse)
    return warehouse.read("panels")


def alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return the alert state transitions between Normal, Pending, Firing and NoData."""
    warehouse = Warehouse(spark, folder).trial()
    monitoring.record_alert_history(warehouse, DATABASE_RULES)
    return warehouse.read("alert_history")


def alert_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alert rule's value and whether it breaches the threshold, per series and minute."""
    return alerts.with_breaches(
        alerts.alert_values(_read_samples(spark, folder), DATABASE_RULES),
        DATABASE_RULES,
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incidents in which a threshold breach lasted longer than the rule's pending period."""
    return alerts.episodes(_read_samples(spark, folder), DATABASE_RULES)


def alert_no_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which an alert rule couldn't be evaluated because samples were missing."""
    return alerts.silences(_read_samples(spark, folder), DATABASE_RULES)


def sync_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which a site's stores were out of sync or differed by more than 100 rows."""
    return alerts.breach_stretches(_read_samples(spark, folder), SYNC_RULES)


def _read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.read_all_samples(Warehouse(spark, folder))


def _read_counter_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _read_samples(spark, folder).filter(metrics.is_counter(col("metric")))
