"""Conversions between cubic metres, million gallons (mgal) and million gallons per day (mgd)."""

from pyspark.sql import Column

# Cubic metres and US gallons per million US gallons.
CUBIC_METRES_PER_MGAL = 3785.41178
GALLONS_PER_MGAL = 1_000_000.0


def volume_to_rate(cubic_metres: Column, days: Column) -> Column:
    """Convert a volume in cubic metres over ``days`` days to a rate in mgd."""
    return cubic_metres / CUBIC_METRES_PER_MGAL / days


def rate_to_volume(mgd: Column, days: Column) -> Column:
    """Convert a rate in mgd over ``days`` days to a volume in mgal."""
    return mgd * days


def to_millions(gallons: Column) -> Column:
    """Convert gallons to mgal, or gallons per day to mgd."""
    return gallons / GALLONS_PER_MGAL


def per_capita_withdrawal(population: Column, gallons_per_person: Column) -> Column:
    """Compute total withdrawal in mgd from population and daily per-capita use."""
    return to_millions(population * gallons_per_person)
