"""purgeflow: list-driven cascading purges over related tables, as Spark jobs.

A purge starts from a list of business keys (vendor numbers), resolves them to
ids inside one tenant and one creation window, derives the key sets of every
dependent table, removes the dependent rows with DataFrame joins and writes the
surviving tables as a new snapshot together with per-table and per-step counts.

Layout:

* ``sources``   - reading tables and the received list, writing snapshots.
* ``functions`` - column-level helpers: filters and text-to-integer keys.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: key sets,
  updates and deletes.
* ``plans``     - the vendor purge itself, its audits and reports.
* ``streaming`` - the purge applied to data that keeps arriving.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
