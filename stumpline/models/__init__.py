"""Rating, forecasting and clustering models trained on match data."""
