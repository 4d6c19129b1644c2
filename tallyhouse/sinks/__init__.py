"""Writers for the warehouse: full, appended, partitioned and range-replaced loads, marts and audit."""
