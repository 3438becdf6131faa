"""Daily supply metrics for long-distance trains."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import null_to_empty
from milepost.plans.calendars import (
    SERVICE_KEY,
    explode_service_days,
    build_service_day_masks,
)
from milepost.plans.feeds import get_latest_downloads
from milepost.plans.transport_trips import (
    is_train,
    filter_long_trips,
    build_timetable_trips,
)
from milepost.settings import TransportSettings
from milepost.sources.gtfs import Timetable

_METRIC_COLUMNS = ("trains", "night_trains", "train_km", "co2_kg")


def compute_daily_supply(
    timetable: Timetable, year: int, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Aggregate trains, night trains, kilometres and CO2 per day and departure country.

    Uses the latest download of each URL. Trips are aggregated by service, then by service-day mask, before the
    masks are exploded into individual days.
    """
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    latest_timetable = timetable.with_feeds(get_latest_downloads(timetable.feeds))
    service_totals = (
        filter_long_trips(
            build_timetable_trips(latest_timetable, settings).filter(is_train()),
            settings,
        )
        .groupBy(*SERVICE_KEY, null_to_empty("departure_country").alias("country"))
        .agg(
            F.count("*").alias("trains"),
            F.count_if("is_night").alias("night_trains"),
            F.sum("distance_km").alias("train_km"),
            F.sum("co2_kg").alias("co2_kg"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    day_masks = build_service_day_masks(
        timetable.calendar, timetable.calendar_dates, start_date, end_date
    )
    mask_totals = (
        service_totals.join(day_masks, SERVICE_KEY)
        .groupBy("country", "block", "days")
        .agg(*sum_exprs)
    )
    return (
        explode_service_days(mask_totals, start_date)
        .groupBy("day", "country")
        .agg(*sum_exprs)
    )
