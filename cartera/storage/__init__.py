"""Output storage: scratch space, catalog tables and views, merges and text exports."""
