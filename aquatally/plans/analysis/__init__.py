"""Descriptive analyses of water use by state, watershed and service area."""

from aquatally.plans.analysis.patterns import (
    watershed_seasonality,
    watershed_trends,
    watershed_use_concentration,
)
from aquatally.plans.analysis.previews import (
    approx_active_watersheds,
    approx_rate_quantiles,
    sampled_national_estimate,
)
from aquatally.plans.analysis.states import (
    state_annual_change,
    state_sector_budget,
    state_water_year_volumes,
    top_watersheds_by_state,
)
from aquatally.plans.analysis.supply import (
    county_population_served,
    supply_consumptive_fraction,
    supply_monthly_disaggregation,
)
from aquatally.plans.analysis.watersheds import (
    annualization_method_gap,
    hydrologic_unit_rollup,
    volumes_to_monthly_rates,
    watershed_annual_rates,
)

__all__ = [
    "annualization_method_gap",
    "approx_active_watersheds",
    "approx_rate_quantiles",
    "county_population_served",
    "hydrologic_unit_rollup",
    "sampled_national_estimate",
    "state_annual_change",
    "state_sector_budget",
    "state_water_year_volumes",
    "supply_consumptive_fraction",
    "supply_monthly_disaggregation",
    "top_watersheds_by_state",
    "volumes_to_monthly_rates",
    "watershed_annual_rates",
    "watershed_seasonality",
    "watershed_trends",
    "watershed_use_concentration",
]
