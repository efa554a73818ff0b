"""Multi-step pipelines: full model builds, refreshes from raw deliveries, and partial refreshes."""
