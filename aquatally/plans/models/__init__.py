"""Modeling and iterative jobs: balancing, clustering, imputation and forecasting."""

from aquatally.plans.models.balancing import balance_irrigation_allocation
from aquatally.plans.models.overlaps import watershed_county_groups
from aquatally.plans.models.plants import plant_consumption_model
from aquatally.plans.models.regimes import seasonal_profile_clusters
from aquatally.plans.models.seasonal import (
    forecast_irrigation_withdrawal,
    impute_masked_months,
)

__all__ = [
    "balance_irrigation_allocation",
    "forecast_irrigation_withdrawal",
    "impute_masked_months",
    "plant_consumption_model",
    "seasonal_profile_clusters",
    "watershed_county_groups",
]
