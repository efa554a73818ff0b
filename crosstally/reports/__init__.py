"""Dashboard reports on the differences between sources and the composition of emissions."""
