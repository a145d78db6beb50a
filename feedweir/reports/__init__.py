"""Read-only reports on the lake: data quality, storage, air quality, orders and visitors."""
