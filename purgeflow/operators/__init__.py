"""DataFrame-in, DataFrame-out building blocks of a purge.

Every join here is a single-column equi-join, so Spark can plan it as a hash or
sort-merge join (never a nested loop). Deletes are ``left_anti`` joins and never
``NOT IN``: key sets may hold NULLs, and ``NOT IN`` against a set holding a NULL
keeps no row at all.
"""
