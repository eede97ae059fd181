"""Sales channel constants and column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel names as recorded by the point-of-sale system, grouped into dine-in, take-away and ancillary business.
DINE_IN_CHANNELS = ("Dining Room", "Bar", "Bar Dining", "Patio")
TAKE_AWAY_CHANNELS = ("Delivery", "Digital", "To Go Sales")
ANCILLARY_CHANNELS = ("Banquet", "Café")

ON_PREMISE = "On-Premise"
OFF_PREMISE = "Off-Premise"


def off_site_flag(channel_col: str) -> Column:
    """Return 0 for dine-in channels, else 1. Kitchen metrics assume that an unknown channel occupies no table."""
    return F.when(F.col(channel_col).isin(*DINE_IN_CHANNELS), 0).otherwise(1)


def valid_party_size(channel_col: str, guest_count_col: str) -> Column:
    """Return the guest count if it is positive and the check is not take-away, otherwise null."""
    is_take_away = F.col(channel_col).isin(*TAKE_AWAY_CHANNELS)
    return F.when(is_take_away, None).when(
        F.col(guest_count_col) > 0, F.col(guest_count_col)
    )


def reporting_channel(channel_col: str) -> Column:
    """Map all dine-in channels to `ON_PREMISE`, leaving other channels unchanged."""
    return F.when(F.col(channel_col).isin(*DINE_IN_CHANNELS), ON_PREMISE).otherwise(
        F.col(channel_col)
    )


def channel_type(channel_col: str) -> Column:
    """Classify take-away channels as off-premise. Sales reports treat all others, even unknown ones, as on-premise."""
    return F.when(F.col(channel_col).isin(*TAKE_AWAY_CHANNELS), OFF_PREMISE).otherwise(
        ON_PREMISE
    )
