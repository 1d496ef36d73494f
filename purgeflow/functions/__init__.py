"""Column-level helpers: row filters and integer keys held as text."""
