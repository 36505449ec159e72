"""Writers for history, full-refresh and derived tables, the landing area and exports."""
