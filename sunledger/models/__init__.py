"""Statistical models and diagnostics. Readings are aggregated first, and all model fitting is distributed."""
