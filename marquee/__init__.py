"""marquee: concession-sales analytics for cinemas on Apache Spark.

The library cleans raw sales-ledger and screening-schedule exports, aligns them
by site-hour, mines weighted association rules between item classes for any
audience segment, recommends partner classes and products, scores those
recommendations on a holdout period, forecasts hourly revenue and per-class
demand from the screening schedule, and turns forecasts into stock plans.

Every operator is a ``DataFrame -> DataFrame`` function; the ``plans`` package
wires them into whole jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
