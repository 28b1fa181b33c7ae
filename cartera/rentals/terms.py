"""Business rules and constants shared by the rental jobs."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

from cartera.functions.dates import timestamp_ntz_literal

FEE_INCREASE_RATE = Decimal("0.1")

# Tenure classes and their minimum tenure in days.
TENURE_CLASSES = {
    "CLIENTE NUEVO": 0,
    "CLIENTE ANTIGUO": 5 * 365,
    "COMPROMISO DE VENTA": 10 * 365,
}

# Property type codes and their descriptions.
PROPERTY_TYPES = {
    "A": "Casa",
    "B": "Departamento",
    "C": "Local",
    "D": "Parcela sin casa",
    "E": "Parcela con casa",
}


def tenure_status(days_col: str) -> Column:
    """Return the highest tenure class whose threshold is met by ``days_col``."""
    lowest_class, *higher_classes = TENURE_CLASSES
    status = lit(lowest_class)
    for name in higher_classes:
        status = when(col(days_col) >= TENURE_CLASSES[name], name).otherwise(status)
    return status


def type_description() -> Column:
    """Return the description for ``type_code``, or null if the code is unknown."""
    description_map = create_map(
        *(lit(text) for entry in PROPERTY_TYPES.items() for text in entry)
    )
    return try_element_at(description_map, "type_code")


def is_lease_active(as_of: datetime) -> Column:
    """Return whether a lease has started and not yet ended at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    ended_at = col("ended_at")
    return (col("started_at") <= as_of_ts) & (ended_at.isNull() | (ended_at > as_of_ts))
