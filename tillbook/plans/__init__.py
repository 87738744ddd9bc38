"""Ready-made queries: each takes a session and a source, reads the tables it needs and returns a DataFrame.

The source is a :class:`~tillbook.sources.readers.Source` or the path of a folder of Parquet tables. A query that
depends on the time takes a ``clock``. One that stores tables takes an ``output`` folder, by default a new one in the
shared folder, and returns what it stored.

``sql/`` states most queries a second time, in plain DuckDB SQL at the default clock. The tests hold the two together.
"""
