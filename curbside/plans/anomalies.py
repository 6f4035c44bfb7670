"""Anomaly detection queries: the detectors, the location model and the stored flags."""

from pyspark.sql import DataFrame, SparkSession

from curbside.jobs import anomalies as jobs
from curbside.operators import anomalies, quantiles
from curbside.plans import AS_OF
from curbside.sources.warehouse import Warehouse


def anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flags that a run of all three detectors raises and saves."""
    return jobs.detect_anomalies(Warehouse(spark, folder).trial(), AS_OF).flags


def upsert_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomalies table after running the two rule-based detectors."""
    trial_warehouse = Warehouse(spark, folder).trial()
    jobs.detect_anomalies(trial_warehouse, AS_OF, forest=None)
    return trial_warehouse.read("anomalies")


def anomaly_missing_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored requests with a missing coordinate."""
    return anomalies.missing_location(_read_requests(spark, folder))


def anomaly_long_open(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that have been open for more than 90 days, with their age."""
    return anomalies.flag_long_open(_read_requests(spark, folder), AS_OF)


def anomaly_all_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return every anomaly reason that matches each request, before precedence is applied."""
    requests = _read_requests(spark, folder).select(*anomalies.DETECTOR_COLUMNS)
    return anomalies.explode_reasons(
        jobs.mark_outliers(requests), anomalies.all_detectors(AS_OF)
    )


def location_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the isolation score of each request's location, flagging the top 30 percent as outliers."""
    locations = _read_requests(spark, folder).select(
        "unique_key", "latitude", "longitude"
    )
    return jobs.mark_outliers(locations).select("unique_key", "score", "is_outlier")


def score_staged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Train a location model on the store, save and reload it, and use it to score the staged requests."""
    trial_warehouse = Warehouse(spark, folder).trial()
    jobs.train_model(trial_warehouse)
    scored = jobs.score_with_saved_model(
        trial_warehouse, trial_warehouse.read("staged_requests")
    )
    return scored.select("load_seq", "unique_key", "score", "cut", "is_outlier")


def contamination_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose distance from the center exceeds the exact 70th percentile."""
    return quantiles.filter_above_exact_threshold(
        anomalies.distance_scores(_read_requests(spark, folder))
    )


def contamination_cut_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate 70th percentile of distance from the center and the number of requests above it."""
    return quantiles.approximate_threshold(
        anomalies.distance_scores(_read_requests(spark, folder))
    )


def anomaly_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored flags by reason, relative to the total number of requests."""
    return anomalies.summarize_flags(
        Warehouse(spark, folder).read("anomalies"), _read_requests(spark, folder)
    )


def stale_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored flags that no longer apply and would be deleted."""
    return jobs.delete_stale_flags(Warehouse(spark, folder).trial(), AS_OF)


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).read("service_requests")
