"""Writers for the unified rows, raw archives and reports."""
