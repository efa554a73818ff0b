"""Statistics and lightweight models for the compared datasets: outliers, trends, forecasts and mapping suggestions."""
