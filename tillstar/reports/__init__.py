"""Business reports. Each takes a `Star` and returns a DataFrame."""
