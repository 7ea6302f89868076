"""Validity checks for log rows and sensor values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from drivelake.functions.numeric import is_finite

# The physically plausible range of each signal; sensors report faults with out-of-range values.
PLAUSIBLE_RANGES = {"speed": (0, 300), "throttle": (0, 1), "brake": (0, 1)}


def has_key() -> Column:
    """Return true if a log row has both a timestamp and a vehicle ID."""
    return expr("ts IS NOT NULL AND vehicle_id IS NOT NULL")


def is_valid_reading() -> Column:
    """Return true if a CAN row has a timestamp, a vehicle ID, a signal and a finite value."""
    return has_key() & col("signal").isNotNull() & is_finite("value")


def plausible_speed() -> Column:
    """Return the GPS speed if it is within the plausible range, otherwise null."""
    return when(col("speed").between(*PLAUSIBLE_RANGES["speed"]), col("speed"))


def plausible_value(signal: str) -> Column:
    """Return the CAN value if the row matches ``signal`` and is within its plausible range, otherwise null."""
    return when(
        (col("signal") == signal) & col("value").between(*PLAUSIBLE_RANGES[signal]),
        col("value"),
    )


def finite_value(signal: str) -> Column:
    """Return the CAN value if the row matches ``signal`` and the value is finite, otherwise null."""
    return when((col("signal") == signal) & is_finite("value"), col("value"))
