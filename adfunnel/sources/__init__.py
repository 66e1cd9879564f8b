"""Input table readers and fault-tolerant table writers."""
