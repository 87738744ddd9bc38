"""Data sinks: tables with atomic commits, merge operations and published reports."""
