"""Data sources: declared tables read from files or a database, and raw payment dumps."""
