"""The reports, loads and warehouse jobs."""
