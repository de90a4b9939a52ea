"""ferry: table replication and reshaping on Spark DataFrames.

The library copies tables from landed source extracts and change logs into
destination tables, reshaping rows on the way (strip metadata, drop, rename,
retype, user row functions) and loading them by append, keyed upsert or
overwrite, with bookmarks, previews, catalog discovery and run reports.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
:mod:`ferry.jobs` wire them to a folder of landed parquet tables.
"""

__version__ = "0.1.0"
