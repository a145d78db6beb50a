"""I/O for CSV folders, object stores, date-partitioned and keyed tables, and estimate services."""
