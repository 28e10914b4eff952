"""Forecast daily revenue per region as a baseline for assessing unexpected figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.settings import SALES_REGIONS
from tallyhouse.sources import tables
from tallyhouse.storage.scratch import checkpoint_result

# Revenue beyond this factor above or below the weekday median is an outlier (a peak or an outage).
_ORDINARY_FACTOR = 1.5


def forecast_revenue(
    fact: DataFrame, days: int = 14, regions: Sequence[str] = SALES_REGIONS
) -> DataFrame:
    """Forecast the table's last ``days`` days from earlier history, alongside actual revenue.

    The forecast is the weekday's median revenue scaled by a linear trend. The trend is fitted
    without outliers, so a holiday peak does not inflate later forecasts. Each region has one row
    per date, so window partitions are bounded by the number of dates.
    """
    region_window = Window.partitionBy("region")
    history = F.when(F.col("days_to_end") >= days, F.col("actual_net"))
    baseline = F.median(history).over(
        Window.partitionBy("region", F.dayofweek("business_date"))
    )
    ratio = F.try_divide(history, F.col("usual"))
    inlier_ratio = F.when(ratio.between(1 / _ORDINARY_FACTOR, _ORDINARY_FACTOR), ratio)
    slope = F.regr_slope(inlier_ratio, "days_to_end").over(region_window)
    mean_days_to_end = F.regr_avgx(inlier_ratio, "days_to_end").over(region_window)
    trend = 1 + F.zeroifnull(slope * (F.col("days_to_end") - mean_days_to_end))
    forecast = F.coalesce(
        F.col("usual") * trend, F.avg(history).over(region_window), F.lit(0.0)
    )
    return (
        _daily_revenue_by_region(fact, regions, days)
        .repartition("region")
        .withColumn("usual", baseline)
        .withColumn("forecast_net", F.round(F.greatest(forecast, F.lit(0.0)), 2))
        .filter(F.col("days_to_end") < days)
        .select("region", "business_date", "actual_net", "forecast_net")
    )


def _daily_revenue_by_region(
    fact: DataFrame, regions: Sequence[str], days: int
) -> DataFrame:
    """Return zero-filled daily revenue per region over the table's range, at least ``days`` long."""
    daily_revenue = checkpoint_result(
        fact.groupBy("region", "business_date").agg(
            money.total("net_revenue").alias("actual_net")
        )
    )
    end = F.max("business_date")
    dates_desc = F.sequence(
        end, F.least(F.min("business_date"), F.date_sub(end, days - 1))
    )
    return (
        daily_revenue.agg(dates_desc.alias("calendar"))
        .select(F.posexplode("calendar").alias("days_to_end", "business_date"))
        .withColumn("region", F.explode(F.lit(list(regions))))
        .join(daily_revenue, ["region", "business_date"], "left")
        .fillna(0.0, "actual_net")
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue for the last two weeks of stored orders."""
    return forecast_revenue(tables.stored_orders(spark, data_dir))
