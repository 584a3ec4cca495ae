"""A summary table per movie and month, refreshed incrementally by month partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reelstar.functions.fields import month_start, run_date
from reelstar.functions.measures import latest_non_null
from reelstar.operators.pruning import prune_to_matching
from reelstar.plans.reports.series import movie_days
from reelstar.sources.warehouse import Rewritable, get_partition_values
from reelstar.tables import FACTS, Table

SUMMARY = Table(
    "monthly_movie_summary",
    "id_pelicula bigint, month_start date, days_listed int, mean_popularity double, "
    "peak_popularity double, closing_votes int, closing_revenue double",
    key=("id_pelicula", "month_start"),
    partition="month_start",
)


def summarise_months(facts: DataFrame) -> DataFrame:
    """Aggregate days listed, popularity and closing totals by movie and month."""
    return (
        movie_days(facts)
        .groupBy("id_pelicula", month_start().alias("month_start"))
        .agg(
            count("*").cast("int").alias("days_listed"),
            avg("popularidad").alias("mean_popularity"),
            F.max("popularidad").alias("peak_popularity"),
            latest_non_null("cant_votos", "id_tiempo").alias("closing_votes"),
            latest_non_null("recaudacion", "id_tiempo").alias("closing_revenue"),
        )
    )


def get_days_with_new_facts(audit: DataFrame) -> DataFrame:
    """Return the days for which the audited loads inserted facts."""
    fact_inserts = audit.where(
        (col("table_name") == FACTS.name) & (col("rows_inserted") > 0)
    )
    return fact_inserts.select(run_date().alias("id_tiempo"))


def refresh_summary(
    warehouse: Rewritable, changed_days: DataFrame | None = None
) -> None:
    """Recompute only the months containing ``changed_days``, or all months if it is omitted."""
    facts, partitions = warehouse.read(FACTS), []
    if changed_days is not None:
        months = changed_days.select(month_start().alias("month_start")).distinct()
        month_days = months.selectExpr(
            "explode(sequence(month_start, last_day(month_start))) AS id_tiempo"
        )
        facts = prune_to_matching(facts, month_days, "id_tiempo")
        partitions = get_partition_values(SUMMARY, months)
    warehouse.replace(SUMMARY, summarise_months(facts), partitions)
