"""Reading input tables, landed responses and snapshots; writing outputs."""
