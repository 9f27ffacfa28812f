"""Strict parsers for ratings file fields, and time-zone-independent timestamp arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Accepted number formats. Spark's built-in casts would also accept "NaN", "1e3" and "4f".
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _parse_number(field: Column, pattern: str, data_type: str) -> Column:
    """Cast ``field`` to ``data_type``, or return null if it does not match ``pattern``.

    Padding and one pair of quotes are stripped. Bare numbers skip the regex extraction, and
    malformed text never reaches the cast, because failed casts are slow.
    """
    stripped = F.get(
        F.regexp_extract_all(field, F.lit(rf'\A *("?)({pattern})\1 *\z'), 2), 0
    )
    return (
        F.when(field.rlike(rf"\A{pattern}\z"), field)
        .otherwise(stripped)
        .try_cast(data_type)
    )


def parse_rating_fields(fields: Sequence[Column]) -> list[Column]:
    """Parse four string fields as user_id, item_id, rating and ts. Malformed fields become null."""
    user_id, item_id, rating, ts = fields
    return [
        _parse_number(user_id, INTEGER_PATTERN, "long").alias("user_id"),
        _parse_number(item_id, INTEGER_PATTERN, "long").alias("item_id"),
        _parse_number(rating, DECIMAL_PATTERN, "float").alias("rating"),
        _parse_number(ts, INTEGER_PATTERN, "long").alias("ts"),
    ]


def to_epoch_seconds(ts_col: str) -> Column:
    """Convert a naive UTC timestamp to whole epoch seconds, regardless of the session time zone."""
    days = F.unix_date(F.to_date(ts_col)).cast("long")
    seconds_of_day = F.hour(ts_col) * 3600 + F.minute(ts_col) * 60 + F.second(ts_col)
    return days * SECONDS_PER_DAY + seconds_of_day


def truncate_to_utc_day(seconds_col: str) -> Column:
    """Truncate epoch seconds to the start of the UTC day, including for dates before 1970."""
    return F.col(seconds_col) - F.pmod(seconds_col, F.lit(SECONDS_PER_DAY))
