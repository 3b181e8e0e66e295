"""Column functions for strings, numbers and epoch-millisecond times."""
