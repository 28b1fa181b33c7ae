"""Input table schemas and helpers for batch, streaming and catalog access."""
