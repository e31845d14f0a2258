"""Daily click forecasts per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    percentile,
    posexplode,
    weekday,
    when,
    zeroifnull,
)

from shoptrail.operators.categories import count_daily_category_clicks
from shoptrail.operators.skew import LookupTable
from shoptrail.sources.workspace import materialize

# Day weights are scaled to integers because `percentile` requires integral frequencies.
_LAST_DAY_WEIGHT = 1_000_000


def forecast_clicks(
    actions: DataFrame, cutoff: str, horizon_days: int = 7, half_life_days: float = 14.0
) -> DataFrame:
    """Return forecast and actual clicks per category for `horizon_days` days starting at `cutoff`.

    The forecast is the site-wide traffic for that weekday times the category's share of traffic.
    Both use only clicks before `cutoff`, weighted towards recent days. Traffic is a median, so a
    spike on a sale day does not carry into the next week.
    """
    daily_clicks = materialize(count_daily_category_clicks(actions), "daily-clicks")
    cutoff_date = lit(cutoff).cast("date")
    history = daily_clicks.filter(col("day") < cutoff_date)
    decay = F.pow(0.5, datediff(cutoff_date, "day") / half_life_days)
    traffic = history.groupBy("day").agg(F.sum("click_count").alias("clicks"))
    traffic = LookupTable(
        traffic.withColumn("weight", floor(_LAST_DAY_WEIGHT * decay) + 1), ["day"]
    )

    median_clicks = []
    for day_offset in range(horizon_days):
        weekday_clicks = when(
            weekday("day") == weekday(date_add(cutoff_date, day_offset)), col("clicks")
        )
        medians = [
            percentile(clicks, 0.5, col("weight"))
            for clicks in (weekday_clicks, col("clicks"))
        ]
        median_clicks.append(coalesce(*medians))
    site_forecast = traffic.table.agg(array(*median_clicks)).scalar()
    total_weight = traffic.table.agg(F.sum("weight")).scalar()

    shares = (
        traffic.join(history)
        .groupBy("category_id")
        .agg(expr("sum(weight * (click_count / clicks)) as share"))
    )
    forecasts = shares.select(
        "*", posexplode(site_forecast).alias("ahead", "shop_clicks")
    )
    return (
        forecasts.withColumn("day", date_add(cutoff_date, "ahead"))
        .join(daily_clicks, ["category_id", "day"], "left")
        .select(
            "category_id",
            col("day").cast("string").alias("action_date"),
            zeroifnull("click_count").alias("actual_clicks"),
            (col("shop_clicks") * col("share") / total_weight).alias("forecast_clicks"),
        )
    )
