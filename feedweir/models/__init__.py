"""Models fitted on the feeds: calibration, fault detection, prediction and clustering."""
