"""Jobs: each reads named tables from a folder and runs one end-to-end task."""
