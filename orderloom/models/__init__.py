"""Statistical models trained on order data."""
