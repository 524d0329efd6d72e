"""Cost, working time and workforce reports. Results are returned without being published."""
