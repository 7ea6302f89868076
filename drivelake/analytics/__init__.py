"""Analytics on the GPS and CAN logs: tracks, signals, sensor health and fleet utilization."""
