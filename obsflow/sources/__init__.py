"""Data sources and sinks: tables, landing files, the weather API and CSV."""
