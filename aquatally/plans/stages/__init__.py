"""Intermediate report stages as standalone jobs, for tracing the lineage of a published figure."""

from aquatally.plans.stages.cleaning import (
    masked_plant_measures,
    matrix_cell_kinds,
    matrix_column_names,
    plant_measures,
    readings_in_report_years,
    service_area_pieces,
    typed_delivery_keys,
    unquoted_plant_names,
    volumes_since_first_report_year,
    watershed_code_spellings,
    zeroed_irrigation_fractions,
)
from aquatally.plans.stages.conversions import (
    covered_month_lengths,
    day_weighted_column_rates,
    delivered_months,
    first_month_column_rates,
    population_by_piece,
    rounded_readings,
    service_area_gallons,
    service_area_monthly_rates,
    watershed_monthly_volumes,
    withdrawal_by_piece,
)
from aquatally.plans.stages.layouts import (
    county_plant_map,
    county_supply_table,
    irrigation_matrix_rows,
    matrix_column_table,
    plant_sum_table,
    service_area_withdrawal_table,
    sorted_plant_sums,
    state_volume_table,
    watershed_month_matrix,
    watershed_month_means,
    written_plant_sums,
    written_supply_map,
)
from aquatally.plans.stages.regions import (
    county_irrigation_volumes,
    first_plant_states,
    plant_county_pairs,
    plant_sums_by_name,
    rejoined_service_area_pairs,
    service_area_county_pairs,
    state_volumes,
    watershed_county_pairs,
    watershed_state_pairs,
)

__all__ = [
    "county_irrigation_volumes",
    "county_plant_map",
    "county_supply_table",
    "covered_month_lengths",
    "day_weighted_column_rates",
    "delivered_months",
    "first_month_column_rates",
    "first_plant_states",
    "irrigation_matrix_rows",
    "masked_plant_measures",
    "matrix_cell_kinds",
    "matrix_column_names",
    "matrix_column_table",
    "plant_county_pairs",
    "plant_measures",
    "plant_sum_table",
    "plant_sums_by_name",
    "population_by_piece",
    "readings_in_report_years",
    "rejoined_service_area_pairs",
    "rounded_readings",
    "service_area_county_pairs",
    "service_area_gallons",
    "service_area_monthly_rates",
    "service_area_pieces",
    "service_area_withdrawal_table",
    "sorted_plant_sums",
    "state_volume_table",
    "state_volumes",
    "typed_delivery_keys",
    "unquoted_plant_names",
    "volumes_since_first_report_year",
    "watershed_code_spellings",
    "watershed_county_pairs",
    "watershed_month_matrix",
    "watershed_month_means",
    "watershed_monthly_volumes",
    "watershed_state_pairs",
    "withdrawal_by_piece",
    "written_plant_sums",
    "written_supply_map",
    "zeroed_irrigation_fractions",
]
