"""Build the alert history and dashboard tables from metric samples."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.times import utc_now
from curbside.operators import alerts, panels
from curbside.operators.alert_rules import DATABASE_RULES, AlertRule
from curbside.operators.series import LOOKBACK
from curbside.sources.table import Table
from curbside.sources.warehouse import Warehouse


def read_all_samples(
    warehouse: Warehouse, read: Callable[[Table], DataFrame] = Table.read
) -> DataFrame:
    """Return the union of the scraped samples and the gauges published by the row count checks."""
    return read(warehouse.table("metric_samples")).unionByName(
        read(warehouse.table("sync_gauges"))
    )


def record_alert_history(
    warehouse: Warehouse, rules: Sequence[AlertRule] = DATABASE_RULES
) -> None:
    """Evaluate the rules over all samples and overwrite the history, since late samples can change past states."""
    warehouse.table("alert_history").overwrite(
        alerts.history(read_all_samples(warehouse), rules)
    )


def refresh_dashboard(
    warehouse: Warehouse,
    end: datetime | None = None,
    length: timedelta = panels.DASHBOARD_RANGE,
) -> None:
    """Overwrite all panels using a time range of `length` ending at `end` (default: the latest sample time)."""
    end = (
        end
        or read_all_samples(warehouse, Table.read_last_period)
        .agg(F.max("ts"))
        .first()[0]
        or utc_now()
    )
    samples_df = read_all_samples(
        warehouse, lambda table: table.read_since(end - length - LOOKBACK)
    )
    warehouse.table("panels").overwrite(panels.dashboard(samples_df, end, length))
