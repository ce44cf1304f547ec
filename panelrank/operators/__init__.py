"""DataFrame -> DataFrame operators over panel data (one row per instrument and day)."""
