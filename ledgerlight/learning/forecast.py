"""Forecast daily transaction volume per branch to help detect incomplete or duplicate loads.

Most branches have too little data to estimate their own seasonality. The model is therefore
fitted bank-wide, and each day's forecast is allocated to branches by their historical share.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from ledgerlight.functions.counts import count_where
from ledgerlight.functions.dates import to_calendar_date
from ledgerlight.operators.ledger import (
    get_account_branches,
    join_distinct_transactions,
    select_ledger_entries,
)
from ledgerlight.sources.folder import BankTables
from ledgerlight.storage.scratch import materialize

HISTORY_END = date(2024, 12, 3)

# Transaction count at which branch-level and bank-wide weekly seasonality are weighted equally.
_SHRINKAGE_STRENGTH = 1_000


def compute_daily_volumes(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count transactions per branch and posting ``day`` as ``actual``, omitting empty days."""
    entries = select_ledger_entries(transactions, day=to_calendar_date("posted_at"))
    branch_entries = join_distinct_transactions(entries, get_account_branches(accounts))
    return branch_entries.groupBy("branch_id", "day").agg(count("*").alias("actual"))


def forecast_volumes(
    volumes: DataFrame, history_end: date, days: int = 28
) -> DataFrame:
    """Train on volumes through ``history_end``; return forecasts and actuals for the next days."""
    volumes = materialize(volumes)
    history = volumes.filter(col("day") <= history_end)
    weekday_counts = array(
        *[count_where(F.weekday("day") == n, "actual") for n in range(7)]
    )
    first_day, bank_weekday_counts = history.agg(F.min("day"), weekday_counts).first()

    forecast = (
        history.groupBy("branch_id")
        .agg(weekday_counts.alias("week"), F.sum("actual").alias("all_days"))
        .withColumn(
            "day",
            _explode_date_range(
                history_end + timedelta(1), history_end + timedelta(days)
            ),
        )
    )
    if first_day is None:
        forecast = forecast.withColumn("forecast", lit(0.0))
    else:
        bank_model = _fit_bank_volume_model(history, first_day, history_end)
        forecast = bank_model.transform(
            forecast.withColumn("features", _calendar_features(history_end))
        )
        forecast = forecast.withColumn(
            "forecast", col("prediction") * _branch_share(bank_weekday_counts)
        )
    return forecast.join(volumes, ["branch_id", "day"], "left").select(
        "branch_id",
        col("day").alias("forecast_date"),
        zeroifnull("actual").alias("actual"),
        "forecast",
    )


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(sequence(lit(start_date), lit(end_date)))


def _calendar_features(history_end: date) -> Column:
    """Build weekday, turn-of-month and trend features. The trend is flat after ``history_end``."""
    weekday_flags = [F.weekday("day") == weekday for weekday in range(1, 7)]
    turn_of_month = ~dayofmonth("day").between(3, 28)
    trend_years = least(datediff("day", lit(history_end)), lit(0)) / 365
    return array_to_vector(
        array(*[x.cast("double") for x in (*weekday_flags, turn_of_month, trend_years)])
    )


def _fit_bank_volume_model(
    history: DataFrame, first_day: date, history_end: date
) -> GeneralizedLinearRegressionModel:
    """Fit a Poisson regression of bank-wide daily counts, including zeros, on calendar features."""
    date_spine = history.sparkSession.range(1).select(
        _explode_date_range(first_day, history_end).alias("day"), lit(0).alias("actual")
    )
    daily_totals = (
        history.select("day", "actual")
        .unionByName(date_spine)
        .groupBy("day")
        .agg(
            F.sum("actual").alias("label"),
            _calendar_features(history_end).alias("features"),
        )
    )
    return GeneralizedLinearRegression(family="poisson", regParam=1e-4, tol=1e-3).fit(
        daily_totals
    )


def _branch_share(bank_weekday_counts: list[int]) -> Column:
    """Return a branch's share of bank volume for the weekday, shrunk towards its overall share."""
    weekday = F.weekday("day")
    branch_total = col("all_days")
    overall_share = branch_total / sum(bank_weekday_counts)
    weekday_share = try_divide(col("week")[weekday], lit(bank_weekday_counts)[weekday])
    weight = branch_total / (branch_total + _SHRINKAGE_STRENGTH)
    return (
        weight * coalesce(weekday_share, overall_share) + (1 - weight) * overall_share
    )


def branch_volume_forecast(
    spark: SparkSession, folder: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Forecast four weeks of daily transaction counts per branch, alongside the actuals."""
    bank = BankTables(spark, folder)
    return forecast_volumes(
        compute_daily_volumes(bank.transactions, bank.accounts), history_end
    )
