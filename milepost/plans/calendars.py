"""Service days derived from the GTFS calendar tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import service_day
from milepost.sources.gtfs import WEEKDAYS

SERVICE_KEY = ["feed_id", "service_id"]

_ADDED, _REMOVED = "1", "2"
# Nine weeks fit into the 63 value bits of a bigint, and each block starts on the same weekday.
_BLOCK_DAYS = 63
_WEEKLY_BITMASK = sum(1 << day for day in range(0, _BLOCK_DAYS, 7))


def get_service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return a representative date per service in either table: the earliest added date, else earliest start date."""
    added_date = F.when(F.col("exception_type") == _ADDED, service_day("date"))
    candidates = calendar_dates.select(
        *SERVICE_KEY, added_date.alias("added")
    ).unionByName(
        calendar.select(*SERVICE_KEY, service_day("start_date").alias("calendar")),
        allowMissingColumns=True,
    )
    first_added = F.min("added")
    first_start = F.min("calendar")
    origin = F.when(first_added.isNotNull(), "added").when(
        first_start.isNotNull(), "calendar"
    )
    return (
        candidates.filter("service_id IS NOT NULL")
        .groupBy(*SERVICE_KEY)
        .agg(
            F.coalesce(first_added, first_start).alias("service_date"),
            origin.alias("origin"),
        )
    )


def build_service_day_masks(
    calendar: DataFrame, calendar_dates: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Encode each service's active days from ``start_date`` through ``end_date`` as one bitmask per nine weeks.

    Returns ``block`` and ``days``, which ``explode_service_days`` expands. Bitmasks make the shuffle about 60 times
    smaller than one row per day, and deduplicate repeated or overlapping rows. Removals override additions.
    """
    max_offset = (end_date - start_date).days

    def days_since_start(column: str) -> Column:
        return F.datediff(service_day(column), F.lit(start_date))

    weekday_mask = sum(
        F.when(
            F.col(weekday) == "1", 1 << ((index - start_date.weekday()) % 7)
        ).otherwise(0)
        for index, weekday in enumerate(WEEKDAYS)
    )
    calendar_masks = (
        calendar.select(
            *SERVICE_KEY,
            weekday_mask.alias("week"),
            days_since_start("start_date").alias("start"),
            days_since_start("end_date").alias("stop"),
        )
        .filter(f"start <= stop AND start <= {max_offset} AND stop >= 0")
        .selectExpr(
            *SERVICE_KEY,
            "week",
            "greatest(start, 0) AS start",
            f"least(stop, {max_offset}) AS stop",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {_BLOCK_DAYS}, stop DIV {_BLOCK_DAYS})) AS block",
        )
        .selectExpr(
            *SERVICE_KEY,
            "block",
            f"""(week * {_WEEKLY_BITMASK}L)
                & shiftleft(-1L, int(greatest(start - block * {_BLOCK_DAYS}, 0)))
                & ~shiftleft(-2L, int(least(stop - block * {_BLOCK_DAYS}, {_BLOCK_DAYS - 1}))) AS days""",
            f"'{_ADDED}' AS exception_type",
        )
    )
    exception_masks = (
        calendar_dates.withColumn("day_no", days_since_start("date"))
        .filter(F.col("day_no").between(0, max_offset))
        .selectExpr(
            *SERVICE_KEY,
            f"day_no DIV {_BLOCK_DAYS} AS block",
            f"shiftleft(1L, day_no % {_BLOCK_DAYS}) AS days",
            "exception_type",
        )
    )
    added_mask, removed_mask = (
        F.expr(f"bit_or(IF(exception_type = '{kind}', days, 0))")
        for kind in (_ADDED, _REMOVED)
    )
    return (
        calendar_masks.unionByName(exception_masks)
        .groupBy(*SERVICE_KEY, "block")
        .agg(added_mask.bitwiseAND(F.bitwise_not(removed_mask)).alias("days"))
        .filter("days != 0")
    )


def explode_service_days(masks: DataFrame, start_date: date) -> DataFrame:
    """Explode the bitmasks from ``build_service_day_masks`` into one row per active ``day``."""
    return (
        masks.selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS bit")
        .filter("bit_get(days, bit) = 1")
        .withColumn(
            "day",
            F.date_add(F.lit(start_date), F.expr(f"int(block * {_BLOCK_DAYS} + bit)")),
        )
        .drop("block", "days", "bit")
    )
