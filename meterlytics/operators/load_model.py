"""A load model of all meters: what each is expected to draw at every hour of both day types.

The fleet's daily shape is the mean of the meters' own, each relative to the meter's level.  A
meter's expected load is the mean of what it drew at such an hour, drawn towards its level times
the fleet's shape; so a meter with few readings, or none at an hour, follows the fleet.  Fitting
takes two groupings of hourly means, whatever the number of readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.functions import calendar
from meterlytics.schema import HORIZON_WEEKS

#: The fleet's shape weighs as much as so many measured hours of the meter.
SHAPE_HOURS = 3.0

#: One hour in so many, the last ones, is held out from training.
HELD_OUT = 5


@dataclass
class LoadModel:
    """A fitted model: ``loads`` has meter_id, day_type, hour and expected_kw, 48 rows for each meter."""

    loads: DataFrame

    def save(self, path: str) -> None:
        """Write the model as a new table."""
        self.loads.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LoadModel:
        """Read a saved model."""
        return cls(spark.read.schema("meter_id string, day_type string, hour int, expected_kw double").parquet(path))

    def predict(self, hours: DataFrame) -> DataFrame:
        """Add predicted_kw to rows with meter_id, date and hour; null for meters the model does not know."""
        rows = hours.withColumn("day_type", calendar.day_type(F.col("date")))
        expected = self.loads.withColumnRenamed("expected_kw", "predicted_kw")
        return rows.join(expected, ["meter_id", "day_type", "hour"], "left").drop("day_type")

    def forecast_days(self, last_dates: DataFrame, days: int = 7 * HORIZON_WEEKS) -> DataFrame:
        """Each meter's energy in kWh on each of so many days after its last_date: meter_id, date, forecast_kwh."""
        dates = last_dates.select("meter_id", F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", days))).alias("date"))
        kinds = self.loads.groupBy("meter_id", "day_type").agg(F.sum("expected_kw").alias("forecast_kwh"))
        found = dates.withColumn("day_type", calendar.day_type(F.col("date"))).join(kinds, ["meter_id", "day_type"])
        return found.select("meter_id", "date", "forecast_kwh")


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean active power per meter, date and hour with a reading: meter_id, date, hour, actual_kw."""
    ts = F.col("ts")
    hours = readings.groupBy("meter_id", ts.cast("date").alias("date"), F.hour(ts).cast("int").alias("hour"))
    return hours.agg(F.avg("active_kw").alias("actual_kw"))


def with_held_out(hours: DataFrame) -> DataFrame:
    """Mark the last hours of each meter, one in five rounded down, as ``is_held_out``."""
    meter = Window.partitionBy("meter_id")
    place = F.row_number().over(meter.orderBy("date", "hour"))
    size = F.count(F.lit(1)).over(meter)
    return hours.withColumn("is_held_out", place > size - F.floor(size / HELD_OUT))


def fit(hours: DataFrame) -> LoadModel:
    """Fit a model to hourly means.  ``hours`` is read twice, so pass a stored table.

    A meter whose level is 0 has no shape of its own to add to the fleet's.
    """
    cell = ["day_type", "hour"]
    own = hours.groupBy("meter_id", calendar.day_type(F.col("date")).alias("day_type"), "hour").agg(
        F.sum("actual_kw").alias("total"), F.count("actual_kw").alias("n")
    )
    level = hours.groupBy("meter_id").agg(F.avg("actual_kw").alias("level"))
    relative = own.join(level, "meter_id").groupBy(*cell).agg(F.avg(F.try_divide(F.col("total") / F.col("n"), "level")).alias("shape"))
    types = F.explode(F.array(F.lit("weekday"), F.lit("weekend"))).alias("day_type")
    cells = hours.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"), types)
    shape = cells.join(relative, cell, "left").select(*cell, F.coalesce("shape", F.lit(1.0)).alias("shape"))
    every = level.crossJoin(F.broadcast(shape)).join(own, ["meter_id", *cell], "left")  # 48 rows for each meter
    usual = F.col("level") * F.col("shape")
    expected = (F.coalesce("total", F.lit(0.0)) + SHAPE_HOURS * usual) / (F.coalesce("n", F.lit(0)) + SHAPE_HOURS)
    return LoadModel(every.select("meter_id", *cell, expected.alias("expected_kw")))
