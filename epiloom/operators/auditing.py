"""Data quality checks and revision history for each location's reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from epiloom.operators.panel import DAY_KEY, LOAD_ORDER, reports
from epiloom.schema import REPORTED_COLUMNS

# Metrics reported as both a daily value and a cumulative total.
AUDITED_METRICS = ("cases", "deaths", "tests", "vaccinations")


def audit_series(observations: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Return one row per data quality issue, with its ``amount``, in the latest report per location and date.

    Issues are a ``gap`` in the preceding dates, a ``negative`` daily value, a ``fall`` from the last non-null
    total, and a ``mismatch`` between the daily value and the day-over-day change in the total. Reports are
    first deduplicated to one per day, so each location's window is bounded by the number of dates.
    """
    columns = [
        f"{prefix}_{metric}"
        for metric in AUDITED_METRICS
        for prefix in ("new", "total")
    ]
    latest_df = reports(observations, columns, ids=LOAD_ORDER, newest_only=True)
    window = Window.partitionBy("location").orderBy("date")

    def build_finding(
        subject: str, name: str, amount: Column, condition: Column
    ) -> Column:
        fields = [
            lit(subject).alias("subject"),
            lit(name).alias("finding"),
            amount.cast("double").alias("amount"),
        ]
        return when(condition, struct(*fields))

    missing_days = datediff("date", lag("date").over(window)) - 1
    findings = [build_finding("date", "gap", missing_days, missing_days > 0)]
    for metric in AUDITED_METRICS:
        daily = col(f"new_{metric}")
        total = col(f"total_{metric}")
        change = total - last(total, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        discrepancy = total - lag(total).over(window) - daily
        findings += [
            build_finding(metric, "negative", daily, daily < 0),
            build_finding(metric, "fall", change, change < 0),
            build_finding(
                metric,
                "mismatch",
                discrepancy,
                (missing_days == 0) & (F.abs(discrepancy) > tolerance),
            ),
        ]
    findings_df = latest_df.withColumn("findings", array(*findings))
    findings_df = findings_df.select(
        *DAY_KEY, "obs_id", inline(array_compact("findings"))
    )
    return findings_df.select(*DAY_KEY, "subject", "finding", "obs_id", "amount")


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the typed reports for each location and date, in load order.

    A stored row starts a new version if it differs from the previous row. Each version has its first
    row's ``obs_id``, its validity interval, its ``stored_rows`` count and its ``changed_columns``.
    Both windows share one shuffle, which distributes each location across partitions by date.
    """
    window = Window.partitionBy(*DAY_KEY).orderBy(*LOAD_ORDER)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reports_df = reports(observations, ids=LOAD_ORDER).withColumns(
        {
            "previous": lag(struct(*REPORTED_COLUMNS)).over(window),
            "place": row_number().over(window),
            "day_rows": count("*").over(unbounded_window),
        }
    )
    changed_columns_sql = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')"
        for name in sorted(REPORTED_COLUMNS)
    )
    reports_df = reports_df.withColumn(
        "changed_columns",
        expr(f"if(place = 1, '', concat_ws(',', {changed_columns_sql}))"),
    )
    return reports_df.filter("place = 1 OR changed_columns != ''").select(
        *DAY_KEY,
        row_number().over(window).alias("version"),
        "obs_id",
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(window).alias("valid_to"),
        (
            coalesce(lead("place").over(window), col("day_rows") + 1) - col("place")
        ).alias("stored_rows"),
        "changed_columns",
        *REPORTED_COLUMNS,
    )
