"""Writers for CSV reports, map tables, CSV matrices and incrementally updated tables."""
