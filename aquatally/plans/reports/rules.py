"""The two sets of calculation rules available for reports."""

from enum import StrEnum


class Rules(StrEnum):
    """Calculation rules for a report. Reports have no default, so neither set is applied by accident."""

    ORIGINAL = "original"
    """Reproduces previously published figures, including their known errors."""

    CORRECTED = "corrected"
    """Distinguishes counties with the same name, masks only measures, and gives true day-weighted rates in mgd."""
