"""Batch jobs that take folder paths, read and write warehouse tables, and are safe to rerun after an interruption."""
