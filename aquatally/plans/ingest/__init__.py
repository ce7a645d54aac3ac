"""Jobs that ingest and validate source files and keep stored tables up to date."""

from aquatally.plans.ingest.crosswalks import (
    crosswalk_replacement_impact,
    layer_validation,
    scan_boundary_layers,
    unpivot_crosswalk_years,
)
from aquatally.plans.ingest.matrices import (
    export_watershed_matrix,
    matrix_file_validation,
    scan_wide_csv,
)
from aquatally.plans.ingest.plants import plant_delivery_merge, scan_record_csv
from aquatally.plans.ingest.revisions import (
    monthly_rates_upsert,
    state_report_incremental_refresh,
)

__all__ = [
    "crosswalk_replacement_impact",
    "export_watershed_matrix",
    "layer_validation",
    "matrix_file_validation",
    "monthly_rates_upsert",
    "plant_delivery_merge",
    "scan_boundary_layers",
    "scan_record_csv",
    "scan_wide_csv",
    "state_report_incremental_refresh",
    "unpivot_crosswalk_years",
]
