"""Batch jobs. Each reads from paths, overwrites its outputs, logs a summary and can be rerun."""
