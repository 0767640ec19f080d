"""Jobs that chain operators and sinks, and the taxi-trip preset."""
