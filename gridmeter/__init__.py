"""Electricity metering analytics on Spark.

The package turns legacy, name-keyed metering registers and readings into a
normalised store, ingests measurement CSV uploads with quarantine, checks data
quality and answers the monthly energy reports.  Every job is a DataFrame
function: it takes DataFrames (or a folder of tables) and returns a lazy
DataFrame, so Catalyst plans the whole job and nothing passes through the
Spark driver.
"""

__version__ = "0.1.0"
