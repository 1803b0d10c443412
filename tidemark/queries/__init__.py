"""Named queries over a folder of point-of-sale source tables.

Each function takes a Spark session and the folder, and returns a DataFrame.
``feed`` reads and checks the raw sources, ``merges`` collapses and merges
changes without writing, and ``jobs`` runs the replication jobs and reads back
what they wrote. A ``.sql`` file beside a module, named like a function,
states the same result in SQL for testing.
"""
