"""Monthly revenue forecast from the monthly history.

A multiplicative seasonal-trend model: each calendar month's seasonal index
is its average revenue over the overall average, the deseasonalised series
gets a least-squares linear trend, and a forecast month is trend times
index. Every step is an aggregate over the per-month table, whose size is
bounded by the calendar; the receipts themselves are only summed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start


def month_index(month: F.Column) -> F.Column:
    return F.year(month) * 12 + F.month(month) - 1


def fit_seasonal_trend(monthly: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Seasonal index per calendar month and the fitted trend parameters.

    ``monthly`` has ``month`` and ``total_revenue``. Returns a frame of
    ``moy`` (1-12) and ``seasonal_index``, and the trend's ``intercept``,
    ``slope`` and last month index ``last_t`` (a few numbers, not data).
    """
    y = monthly.select(
        month_index(F.col("month")).alias("t"),
        F.month("month").alias("moy"),
        F.col("total_revenue").cast("double").alias("y"),
    )
    overall = y.agg(F.avg("y")).first()[0] or 0.0
    seasonal = y.groupBy("moy").agg(
        (F.avg("y") / F.lit(overall)).alias("seasonal_index") if overall else F.lit(1.0).alias("seasonal_index")
    )
    deseason = y.join(seasonal, "moy").select(
        "t",
        F.when(F.col("seasonal_index") != 0, F.col("y") / F.col("seasonal_index")).otherwise(F.col("y")).alias("d"),
    )
    fit = deseason.agg(
        F.avg("t").alias("mt"),
        F.avg("d").alias("md"),
        F.covar_pop("t", "d").alias("ctd"),
        F.var_pop("t").alias("vt"),
        F.max("t").alias("last_t"),
    ).first()
    slope = fit["ctd"] / fit["vt"] if fit["vt"] else 0.0
    params = {
        "slope": float(slope),
        "intercept": float((fit["md"] or 0.0) - slope * (fit["mt"] or 0.0)),
        "last_t": int(fit["last_t"] or 0),
    }
    return seasonal, params


def forecast_from_monthly(monthly: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months after the last month of ``monthly``."""
    seasonal, p = fit_seasonal_trend(monthly)
    t = F.col("id") + F.lit(p["last_t"])
    ahead = monthly.sparkSession.range(1, horizon + 1).select(
        t.alias("t"), (t % 12 + 1).cast("int").alias("moy")
    )
    trend = F.lit(p["intercept"]) + F.lit(p["slope"]) * F.col("t")
    out = ahead.join(seasonal, "moy", "left").select(
        F.make_date((F.col("t") / 12).cast("int"), F.col("moy"), F.lit(1)).alias("month"),
        trend.alias("trend_revenue"),
        F.coalesce("seasonal_index", F.lit(1.0)).alias("seasonal_index"),
    )
    return out.withColumn(
        "forecast_revenue", (F.col("trend_revenue") * F.col("seasonal_index")).cast("decimal(24,2)")
    ).select("month", "forecast_revenue", "trend_revenue", "seasonal_index").orderBy("month")


def whole_months(fact_sales: DataFrame) -> DataFrame:
    """Net revenue per month, without a first or last month that the data covers in part."""
    monthly = (
        fact_sales.where(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.sum("net_amount").alias("total_revenue"),
            F.min("transaction_date").alias("first_day"),
            F.max("transaction_date").alias("last_day"),
        )
        .checkpoint()
    )
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    partial = ((F.col("month") == F.lit(ends["first"])) & (F.col("first_day") > F.col("month"))) | (
        (F.col("month") == F.lit(ends["last"])) & (F.col("last_day") < F.last_day("month"))
    )
    return monthly.where(~partial).select("month", "total_revenue")


def revenue_forecast(fact_sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast net revenue for the months after the last whole month of all receipts."""
    return forecast_from_monthly(whole_months(fact_sales), horizon)


def holdout_error(monthly: DataFrame, holdout: int = 6) -> DataFrame:
    """Mean absolute percentage error of forecasting the last ``holdout`` months."""
    w = Window.orderBy(F.col("month").desc())
    ranked = monthly.withColumn("_r", F.row_number().over(w))
    history = ranked.where(F.col("_r") > holdout).drop("_r")
    actual = ranked.where(F.col("_r") <= holdout).select("month", F.col("total_revenue").cast("double").alias("actual"))
    fc = forecast_from_monthly(history, holdout)
    return fc.join(actual, "month").agg(
        F.avg(F.abs(F.col("forecast_revenue").cast("double") - F.col("actual")) / F.col("actual")).alias("mape")
    )
