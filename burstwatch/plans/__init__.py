"""Jobs that compose operators into the detectors and the anomaly-table pipeline."""
