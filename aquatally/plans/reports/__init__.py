"""Annual state and county reports, their map layers, and the batch jobs that publish them."""

from aquatally.plans.reports.batch import (
    batch_rollup,
    county_batch_rollup,
    county_batch_rollup_corrected,
    state_batch_rollup,
)
from aquatally.plans.reports.budget import (
    county_water_budget,
    original_vs_corrected_totals,
)
from aquatally.plans.reports.irrigation import (
    county_irrigation,
    county_irrigation_corrected,
)
from aquatally.plans.reports.state import (
    state_annual_from_rates,
    state_annual_from_volumes,
    state_annual_from_volumes_corrected,
    state_map_layer,
)
from aquatally.plans.reports.supply import (
    county_map_layer,
    county_supply_consumption,
    county_supply_consumption_corrected,
    county_supply_withdrawal,
    county_supply_withdrawal_corrected,
)
from aquatally.plans.reports.thermoelectric import (
    county_thermoelectric,
    county_thermoelectric_corrected,
)

__all__ = [
    "batch_rollup",
    "county_batch_rollup",
    "county_batch_rollup_corrected",
    "county_irrigation",
    "county_irrigation_corrected",
    "county_map_layer",
    "county_supply_consumption",
    "county_supply_consumption_corrected",
    "county_supply_withdrawal",
    "county_supply_withdrawal_corrected",
    "county_thermoelectric",
    "county_thermoelectric_corrected",
    "county_water_budget",
    "original_vs_corrected_totals",
    "state_annual_from_rates",
    "state_annual_from_volumes",
    "state_annual_from_volumes_corrected",
    "state_batch_rollup",
    "state_map_layer",
]
