"""Multi-step pipelines, each with a single entry point and safe to rerun after an interruption."""
