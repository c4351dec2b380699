"""Statistics and chart data over the run dataset."""
