"""Writers of the lake: raw zone, curated batch folders, tables, commit log."""
