"""Flag anomalous requests and maintain the anomalies table and the location model."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curbside.operators import anomalies, isolation_forest
from curbside.operators.isolation_forest import DEFAULT_FOREST, ForestSettings
from curbside.operators.quantiles import CONTAMINATION, exact_threshold
from curbside.sources.scratch import materialize, staged
from curbside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnomalyReport:
    """Anomaly flags raised by one run, with counts by reason."""

    flags: DataFrame
    rows_scanned: int
    flags_by_reason: dict[str, int]


def detect_anomalies(
    warehouse: Warehouse,
    as_of: datetime,
    *,
    contamination: float = CONTAMINATION,
    forest: ForestSettings | None = DEFAULT_FOREST,
    replace: bool = False,
) -> AnomalyReport:
    """Flag each anomalous request with a single reason and save the flags.

    Existing flags for other keys are kept unless `replace` is set. If `forest` is None or the
    model fails, only the rule-based detectors are applied.
    """
    requests_df = warehouse.read("service_requests").select(*anomalies.DETECTOR_COLUMNS)
    detectors = anomalies.rule_detectors(as_of)
    if forest:
        try:
            requests_df, detectors = mark_outliers(
                requests_df, contamination, forest
            ), anomalies.all_detectors(as_of)
        except Exception:
            log.warning(
                "The location model failed, so only the rules are applied",
                exc_info=True,
            )
    counts = dict(anomalies.count_by_reason(requests_df, detectors).collect())
    rows_scanned = sum(counts.values())
    counts.pop(None, None)
    flags_df = anomalies.flag(requests_df, detectors)
    if replace:
        warehouse.table("anomalies").overwrite(flags_df)
    elif counts:
        warehouse.table("anomalies").upsert(flags_df)
    log.info("Scanned %d requests and flagged %s", rows_scanned, counts or "none")
    return AnomalyReport(flags_df, rows_scanned, counts)


def mark_outliers(
    requests_df: DataFrame,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit an isolation forest and add `score` and `is_outlier`, which is true above the contamination threshold."""
    scored_df = materialize(
        requests_df.withColumn(
            "score", isolation_forest.score(isolation_forest.fit(requests_df, forest))
        )
    )
    return scored_df.withColumn(
        "is_outlier", col("score") > exact_threshold(scored_df, contamination)
    )


def train_model(
    warehouse: Warehouse,
    *,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = DEFAULT_FOREST,
) -> None:
    """Fit an isolation forest on the primary store and save it with the threshold derived from the training scores."""
    requests_df = warehouse.read("service_requests")
    with (
        staged(warehouse.spark, isolation_forest.fit(requests_df, forest)) as leaves_df,
        staged(
            warehouse.spark,
            requests_df.select(isolation_forest.score(leaves_df).alias("score")),
        ) as scores_df,
    ):
        warehouse.table("location_model").overwrite(
            leaves_df.withColumn("cut", lit(exact_threshold(scores_df, contamination)))
        )


def score_with_saved_model(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Add `score`, `cut` (the saved threshold) and `is_outlier` without refitting. All are null if no model exists."""
    model_df = warehouse.read("location_model")
    threshold = lit(model_df.agg(F.max("cut")).first()[0]).cast("double")
    scored_df = requests_df.withColumns(
        {"score": isolation_forest.score(model_df), "cut": threshold}
    )
    return scored_df.withColumn("is_outlier", col("score") > col("cut"))


def delete_stale_flags(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Delete and return stored flags that no longer apply. Upserts alone never remove them."""
    table = warehouse.table("anomalies").pinned()
    stale_df = materialize(
        anomalies.find_stale_flags(
            table.read(), warehouse.read("service_requests"), as_of
        )
    )
    table.delete(stale_df)
    return stale_df
