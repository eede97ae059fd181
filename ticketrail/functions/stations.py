"""Column expressions for matching free-text shift locations to kitchen stations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The expediter station, where finished plates are checked. It has a kitchen display but does no cooking.
EXPO_STATION = "KMEXPO"

# Separates the names of stations that share a kitchen display, as in `PIZZA / SALAD`.
COMBINATION_SEPARATOR = " / "

# Station name abbreviations used in schedules, applied in this order.
STATION_ABBREVIATIONS = {"broiler": "broil", "sandwich": "sand", "apps": "app"}


def station_keywords(station_name: Column) -> Column:
    """Return the keywords that identify a station in a lowercased location."""
    normalized_name = F.lower(station_name)
    for full_name, abbreviation in STATION_ABBREVIATIONS.items():
        normalized_name = F.replace(
            normalized_name, F.lit(full_name), F.lit(abbreviation)
        )
    return F.array_remove(F.split(normalized_name, COMBINATION_SEPARATOR), "")


def station_entry(station_name: Column) -> Column:
    """Build the station struct that `matching_stations` expects. The structs sort by name."""
    return F.struct(
        station_name.alias("name"),
        station_name.contains(COMBINATION_SEPARATOR).alias("combined"),
        station_keywords(station_name).alias("keywords"),
    )


def matching_stations(location: Column, stations: Column) -> Column:
    """Return the station names that match a lowercased location, given a sorted array of station structs.

    The result holds every non-combined station with a keyword in the location. If there are none, it falls back to
    the first matching combined station. The last name in the result is the location's primary station.
    """
    matches = F.filter(
        stations,
        lambda station: F.exists(
            station["keywords"], lambda keyword: location.contains(keyword)
        ),
    )
    non_combined_matches = F.filter(matches, lambda station: ~station["combined"])
    return F.when(F.size(non_combined_matches) > 0, non_combined_matches).otherwise(
        F.slice(matches, 1, 1)
    )["name"]
