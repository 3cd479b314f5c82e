"""Listings of the legacy registers, every row with all its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmeter.schemas import PLANT_UNITS, REGISTERED_USERS


def unit_register(units: DataFrame) -> DataFrame:
    """All legacy units with their eleven columns, unfiltered and untrimmed."""
    return units.select(*PLANT_UNITS.fieldNames())


def customer_register(users: DataFrame) -> DataFrame:
    """All legacy customers with their seven columns, unfiltered and untrimmed."""
    return users.select(*REGISTERED_USERS.fieldNames())


# DuckDB SQL stating what the listings return, over views named after the tables.
UNIT_REGISTER_SQL = """
SELECT id, heiti, tegund, tegund_stod, eigandi, ar_uppsett, manudir_uppsett, dagur_uppsett, x_hnit, y_hnit, tengd_stod
FROM plant_units
"""

CUSTOMER_REGISTER_SQL = "SELECT id, heiti, kennitala, eigandi, ar_stofnad, x_hnit, y_hnit FROM registered_users"
