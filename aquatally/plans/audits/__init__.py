"""Data quality audits of the estimates, crosswalks and apportionment results."""

from aquatally.plans.audits.apportionment import (
    apportionment_mass_balance,
    join_natural_fanout,
    state_apportionment_bounds,
    state_county_reconciliation,
)
from aquatally.plans.audits.county_names import (
    county_name_pooling,
    plant_county_resolution,
)
from aquatally.plans.audits.coverage import state_report_coverage
from aquatally.plans.audits.crosswalks import (
    crosswalk_fraction_audit,
    crosswalk_unmatched_units,
    crosswalk_year_drift,
)
from aquatally.plans.audits.estimates import (
    monthly_rate_outliers,
    no_data_profile,
    provisional_vs_published,
    revision_impact,
    series_gaps,
    source_total_reconciliation,
)
from aquatally.plans.audits.reports import (
    irrigation_county_conflicts,
    matrix_repeated_watersheds,
    thermoelectric_reconciliation,
)

__all__ = [
    "apportionment_mass_balance",
    "county_name_pooling",
    "crosswalk_fraction_audit",
    "crosswalk_unmatched_units",
    "crosswalk_year_drift",
    "irrigation_county_conflicts",
    "join_natural_fanout",
    "matrix_repeated_watersheds",
    "monthly_rate_outliers",
    "no_data_profile",
    "plant_county_resolution",
    "provisional_vs_published",
    "revision_impact",
    "series_gaps",
    "source_total_reconciliation",
    "state_apportionment_bounds",
    "state_county_reconciliation",
    "state_report_coverage",
    "thermoelectric_reconciliation",
]
