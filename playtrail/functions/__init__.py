"""Column expressions for timestamps, time zones, JSON payloads, names and numbers."""
