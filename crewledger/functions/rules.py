"""Pricing and payroll rules, as column expressions using exact decimal arithmetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    lit,
    lower,
    nullifzero,
    when,
)

from crewledger.sources.schemas import LENGTH_COLUMNS, MONEY, MONEY_TOTAL

# Ids of the work types that have a pricing rule. All other types are priced manually.
MOUNT = 1
DEMOUNT = 2
CAMERA_WORK = 3
RECORDER_WORK = 4
TARIFF_TYPES = [MOUNT, DEMOUNT, CAMERA_WORK, RECORDER_WORK]

# Number of cameras included in the mount tariff; each additional camera incurs a surcharge.
INCLUDED_CAMERAS = 8
EXTRA_CAMERA_PRICE = Decimal(1000)

# Tax rate that workers pay on the amount they bill.
TAX_PERCENT = 6

MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

# Batch jobs timestamp rows with a caller-supplied run time, so reruns write the same timestamps.
# The CLI passes the current time; this is the fallback when no run time is supplied.
DEFAULT_RUN_TIME = datetime(2024, 2, 1)


def job_price(
    tariff_col: str = "tariff",
    included_cameras: int = INCLUDED_CAMERAS,
    extra_camera_price: Decimal = EXTRA_CAMERA_PRICE,
) -> Column:
    """Compute a job's price from ``type_id``, ``camera`` and the tariff column.

    Returns null, marking the job as not yet priced, if the work type has no pricing rule, a
    required input is null, or the amount overflows ``MONEY``.
    """
    type_id = col("type_id")
    base = col(tariff_col)
    cameras = col("camera").cast("long")
    extra_cameras = when(cameras <= included_cameras, 0).otherwise(
        cameras - included_cameras
    )
    return (
        when(
            type_id == MOUNT, base + extra_cameras * lit(extra_camera_price).cast(MONEY)
        )
        .when(type_id == CAMERA_WORK, base * cameras)
        .when(type_id.isin(DEMOUNT, RECORDER_WORK), base)
        .try_cast(MONEY)
    )


def gross_pay(net_col: str) -> Column:
    """Return the smallest whole gross amount that leaves at least ``net_col`` after tax."""
    return ceil(col(net_col) * 100 / (100 - TAX_PERCENT)).cast(MONEY_TOTAL)


def total_length() -> Column:
    """Sum a row's material lengths in metres without overflow; null if any length is null."""
    return sum(col(name).cast("long") for name in LENGTH_COLUMNS)


def month_number(month_col: str) -> Column:
    """Map a full English month name (case-insensitive) to 1-12, and any other value to null."""
    names = lit([name.lower() for name in MONTH_NAMES])
    return nullifzero(array_position(names, lower(month_col))).cast("int")
