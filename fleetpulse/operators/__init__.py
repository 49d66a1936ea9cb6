"""DataFrame -> DataFrame operators over readings and the anomaly log."""
