"""Column expressions for validating and encoding offer terms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    sort_array,
)

# Known delivery channels and offer types.
CHANNELS = ("web", "email", "mobile", "social")
OFFER_TYPES = ("bogo", "discount", "informational")

NUMERIC_TERMS = ("reward", "difficulty", "duration")
TERMS = ("offer_type", *NUMERIC_TERMS, "channels")


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def has_valid_terms() -> Column:
    """Check that reward and difficulty are non-negative and that duration is finite and positive.

    The result is null if a term is null and none of the others is out of range.
    """
    duration = col("duration")
    return (
        (col("reward") >= 0)
        & (col("difficulty") >= 0)
        & (duration > 0)
        & (duration < float("inf"))
    )


def has_valid_channels() -> Column:
    """Check that ``channels`` is non-empty and has no nulls or duplicates. A null array yields null."""
    n_channels = array_size("channels")
    return (n_channels > 0) & (
        array_size(array_distinct(array_compact("channels"))) == n_channels
    )


def is_rewarded() -> Column:
    """Check whether the offer can be completed, i.e. its type is null or anything other than ``informational``."""
    return ~col("offer_type").eqNullSafe("informational")


def has_channel(channel: str) -> Column:
    """Check whether ``channels`` contains an exact match for ``channel``."""
    return null_as_false(array_contains("channels", channel))


def offer_flags(
    channels: Sequence[str] = CHANNELS, types: Sequence[str] = OFFER_TYPES
) -> dict[str, Column]:
    """Build 0/1 indicator columns ``channel_<name>`` and ``type_<name>``. Unknown and null values set no flag."""
    flags = {f"channel_{name}": has_channel(name) for name in channels}
    flags |= {f"type_{name}": col("offer_type").eqNullSafe(name) for name in types}
    return {name: flag.cast("int") for name, flag in flags.items()}


def format_channels() -> Column:
    """Format the non-null channels as a sorted, comma-separated string for flat reports."""
    return array_join(sort_array("channels"), ",")
