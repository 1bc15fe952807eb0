"""Data quality checks for reading values and timestamps."""

from __future__ import annotations

import math
import string
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CLOCK_LEAD = timedelta(minutes=5)
MAX_DELIVERY_DELAY = timedelta(days=30)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is not null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def within_limits(value: Column, low: Column, high: Column) -> Column:
    """Check that ``low <= value <= high``. A null or NaN bound is ignored."""
    meets_lower_bound = low.isNull() | F.isnan(low) | (value >= low)
    meets_upper_bound = high.isNull() | F.isnan(high) | (value <= high)
    return meets_lower_bound & meets_upper_bound


def has_plausible_timestamp(max_delay: timedelta = MAX_DELIVERY_DELAY) -> Column:
    """Check that ``ts`` is at most ``max_delay`` before ``received_at``.

    Clock skew of up to :data:`MAX_CLOCK_LEAD` past ``received_at`` is allowed. A null ``ts``
    yields false rather than null.
    """
    ts = F.col("ts")
    received_at = F.col("received_at")
    return ts.isNotNull() & (received_at - ts).between(-MAX_CLOCK_LEAD, max_delay)


def clean_metric(metric: Column) -> Column:
    """Trim spaces from a metric name and lowercase A-Z, leaving other characters unchanged."""
    return F.translate(F.trim(metric), string.ascii_uppercase, string.ascii_lowercase)
