"""Electricity-meter analytics on Spark.

Raw meter exports and pushed feed readings are cleaned, rolled up by hour,
day and month, priced under a time-of-use tariff, and turned into outage-loss
estimates and repeatable next-day, peak-load and 52-week forecasts.  Every
operator is a DataFrame transformation keyed by ``meter_id``, so the same code
serves one household or a fleet of meters.
"""

__version__ = "0.1.0"
