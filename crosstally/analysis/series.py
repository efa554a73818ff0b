"""Interpolation and forecasting for yearly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally import codes
from crosstally.functions.measures import sum_where
from crosstally.operators.expand import explode_range
from crosstally.storage.scratch import materialize

MIN_TRAINING_YEARS = 5

# Weight of each year relative to the following year. The backtest selects one of these.
DISCOUNT_FACTORS = (0.7, 0.8, 0.9, 1.0)


def interpolate_missing_years(fao_data: DataFrame) -> DataFrame:
    """Return a linearly interpolated row for each missing year between two known years of a series."""
    series_keys = ["area_code", "item_code"]
    year_window = Window.partitionBy(series_keys).orderBy("previous_year")
    start = F.col("previous_year")
    end = F.col("next_year")
    year = F.col("year")
    missing_ranges = (
        fao_data.filter(F.isnotnull("value"))
        .groupBy(*series_keys, year.alias("previous_year"))
        .agg(F.avg("value").alias("known"))
        .withColumns(
            {
                "next_year": F.lead(start).over(year_window),
                "rise": F.lead("known").over(year_window) - F.col("known"),
            }
        )
        .filter(end > start + 1)
    )
    value = F.col("known") + F.col("rise") * (year - start) / (end - start)
    return explode_range(missing_ranges, start + 1, end - 1, "year").select(
        *series_keys, year, start, end, value.alias("value")
    )


def forecast(cw_data: DataFrame, last_training_year: int, horizon: int) -> DataFrame:
    """Forecast each country's grand total with a linear regression weighted toward recent years.

    The discount factor is selected by backtesting on the last training years. If no factor beats the naive
    ``baseline`` (the last value carried forward) in the backtest, the baseline is used as the forecast.
    """
    totals = materialize(
        cw_data.filter((F.col("sector") == codes.CW_GRAND_TOTAL) & F.isnotnull("value"))
        .groupBy(F.col("iso_code3").alias("country_code"), "year")
        .agg(F.avg("value").alias("value"))
    )
    discount = _select_best_discount(
        _compute_linear_forecasts(
            totals, last_training_year - horizon, horizon, DISCOUNT_FACTORS
        )
    )
    forecasts = _compute_linear_forecasts(
        totals, last_training_year, horizon, (discount or 1.0,)
    )
    predicted = F.col("predicted" if discount else "baseline")
    return forecasts.select(
        "country_code", "year", "actual", "baseline", predicted.alias("predicted")
    )


def _compute_linear_forecasts(
    totals: DataFrame, origin_year: int, horizon: int, discounts: tuple[float, ...]
) -> DataFrame:
    """Return actual, baseline and predicted values per country, discount factor and year after ``origin_year``."""
    x = (F.col("year") - origin_year).cast("double")
    y = F.col("value")
    is_training = x <= 0
    age = F.count_if(is_training).over(
        Window.partitionBy("country_code").orderBy(F.desc("year"))
    )

    def weighted_mean(term: Column) -> Column:
        return F.try_divide(F.sum(term * F.col("weight")), F.sum("weight"))

    fits = (
        totals.withColumn("age", age)
        .withColumn("discount", F.explode(F.lit(list(discounts))))
        .withColumn("weight", F.when(is_training, F.pow("discount", "age")))
        .groupBy("country_code", "discount")
        .agg(
            F.count_if(is_training).alias("training_years"),
            F.max_by(y, F.when(is_training, x)).alias("baseline"),
            weighted_mean(x).alias("mean_x"),
            weighted_mean(y).alias("mean_y"),
            F.try_divide(
                weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
                weighted_mean(x * x) - weighted_mean(x) ** 2,
            ).alias("slope"),
            F.array(*(sum_where(x == step) for step in range(1, horizon + 1))).alias(
                "actuals"
            ),
        )
        .filter(F.col("training_years") >= MIN_TRAINING_YEARS)
    )
    step = F.col("index") + 1
    trend = F.col("mean_y") + F.col("slope") * (step - F.col("mean_x"))
    # An extreme outlier can overflow one country's fit. Fall back to the baseline so it cannot corrupt the backtest.
    predicted = F.when(F.abs(trend) < float("inf"), trend).otherwise(F.col("baseline"))
    return fits.select(
        "*", F.posexplode("actuals").alias("index", "actual")
    ).withColumns({"year": (origin_year + step).cast("long"), "predicted": predicted})


def _select_best_discount(backtest: DataFrame) -> float | None:
    """Return the discount factor with the largest gain over the baseline, or None if none beats it.

    Errors are compared as ratios so that large countries do not dominate, then scaled and summed as whole numbers.
    """
    error, baseline_error = (
        F.abs(F.col(name) - F.col("actual")) for name in ("predicted", "baseline")
    )
    gain = F.when(
        F.abs(baseline_error - error) > 1e-9,
        F.rint(1e6 * F.try_divide(baseline_error - error, baseline_error + error)),
    )
    gains = dict(backtest.groupBy("discount").agg(F.zeroifnull(F.sum(gain))).collect())
    best_discount = max(sorted(gains), key=gains.get, default=None)
    return best_discount if best_discount and gains[best_discount] > 0 else None
