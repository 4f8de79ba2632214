"""The whole batch job: ingest export lines, analyse every meter, write five outputs.

Outputs below the caller's folder: ``readings`` (parquet, partitioned by meter_id),
``quarantine`` (bad lines), ``outage_loss``, ``peak_weekday``, ``peak_weekend`` and
``next_day`` (one decimal line per meter), and ``horizon`` (week,day,kwh,date lines).
Priced hourly totals are written once to a work table and read back by all four analyses,
which cuts the lineage to the raw lines and survives the loss of executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import cleaning, forecast, revenue, rollups, series
from meterlytics.plans import forecast_jobs, ingest_jobs
from meterlytics.schema import HORIZON_WEEKS
from meterlytics.session import fresh_work_dir
from meterlytics.sources import tables, text_results

METRICS = ["outage_loss", "peak_weekday", "peak_weekend", "next_day"]


def fit(priced_totals: DataFrame) -> dict[str, DataFrame]:
    """Per-meter outage loss, daily-series fit and peak-series fit over priced hourly totals."""
    peak_keys = ["meter_id", "day_type"]
    return {
        "loss": revenue.outage_revenue_loss(priced_totals),
        "daily_params": series.series_params(series.period_changes(rollups.daily_series(priced_totals))),
        "peak_params": series.series_params(
            series.period_changes(rollups.peak_series(priced_totals), peak_keys), peak_keys, anchor=series.MONTH_FIRST
        ),
    }


def materialised_fits(spark: SparkSession, priced_totals: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the fits (one small row per series) to work tables and read them back.

    Every output then starts from these tables, so the fits are computed once and the
    outputs' lineage stops here.
    """
    out = {}
    for name, df in fit(priced_totals).items():
        path = os.path.join(out_dir, "_work", name)
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path)
    return out


def analyse_fits(fits: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four per-meter results and the horizon from fitted parameters."""
    return {
        "loss": fits["loss"],
        "peak": forecast.forecast_peak_load(fits["peak_params"]),
        "next_day": forecast.forecast_next_day(fits["daily_params"]),
        "horizon": forecast_jobs.horizon_from_params(fits["daily_params"]),
    }


def analyse(priced_totals: DataFrame) -> dict[str, DataFrame]:
    """The four per-meter analyses and the horizon over priced hourly totals."""
    return analyse_fits(fit(priced_totals))


def metric_frames(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """(meter_id, value) frames for the four scalar metrics."""
    peak = results["peak"]
    return {
        "outage_loss": results["loss"].select("meter_id", F.col("loss_per_day").alias("value")),
        "peak_weekday": peak.filter(F.col("day_type") == "weekday").select("meter_id", F.col("forecast_kwh").alias("value")),
        "peak_weekend": peak.filter(F.col("day_type") == "weekend").select("meter_id", F.col("forecast_kwh").alias("value")),
        "next_day": results["next_day"].select("meter_id", F.col("forecast_kwh").alias("value")),
    }


def materialised_totals(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Write priced hourly totals to a work table below ``out_dir`` and read them back."""
    totals_dir = os.path.join(out_dir, "_work", "priced_hourly")
    totals = rollups.priced(rollups.hourly_totals(readings))
    totals.write.mode("errorifexists").parquet(totals_dir)
    return spark.read.schema(totals.schema).parquet(totals_dir)


def run_energy_report(spark: SparkSession, lines: DataFrame, out_dir: str, on_error: str = "drop") -> DataFrame:
    """Run the batch job over raw export lines and write every output below ``out_dir``.

    Returns one row per meter with a valid reading: loss_per_day, peak_weekday_kwh,
    peak_weekend_kwh, next_day_kwh and horizon_days (horizon lines written).  A meter
    with a short series gets null forecasts instead of failing the run.
    """
    readings = ingest_jobs.run_ingest(spark, lines, out_dir, on_error=on_error)
    totals = materialised_totals(spark, readings, out_dir)

    results = analyse_fits(materialised_fits(spark, totals, out_dir))
    text_results.write_metrics(metric_frames(results), out_dir)
    text_results.write_horizon(results["horizon"], os.path.join(out_dir, "horizon"))

    return summary(results)


def summary(results: dict[str, DataFrame]) -> DataFrame:
    """One row per meter with its results, from the fitted series alone; the written texts are not read again.

    Forecasts repeat for the same fit, so these are the values written.
    """
    peak = results["peak"].groupBy("meter_id").pivot("day_type", ["weekday", "weekend"]).agg(F.first("forecast_kwh"))
    return (
        results["loss"]
        .join(peak, "meter_id", "left")
        .join(results["next_day"], "meter_id", "left")
        .select(
            "meter_id",
            "loss_per_day",
            F.col("weekday").alias("peak_weekday_kwh"),
            F.col("weekend").alias("peak_weekend_kwh"),
            F.col("forecast_kwh").alias("next_day_kwh"),
            F.when(F.col("forecast_date").isNull(), 0).otherwise(HORIZON_WEEKS * forecast.DAYS_PER_WEEK).cast("long").alias("horizon_days"),
        )
    )


def energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over the data folder's export lines, outputs in a fresh work folder."""
    out_dir = fresh_work_dir(spark, "energy_report")
    return run_energy_report(spark, tables.meter_lines(spark, data_dir), out_dir)


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four scalar results as text folders and read them back."""
    out_dir = fresh_work_dir(spark, "write_metrics")
    readings = cleaning.ingest_readings(tables.meter_lines(spark, data_dir))
    results = analyse_fits(materialised_fits(spark, materialised_totals(spark, readings, out_dir), out_dir))
    text_results.write_metrics(metric_frames(results), out_dir)
    return text_results.read_metrics(spark, out_dir, METRICS)


def write_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 52-week horizon as text lines and read them back with line positions."""
    return forecast_jobs.written_horizon(spark, data_dir)
