"""Reading the input tables and the received list; writing snapshots."""
