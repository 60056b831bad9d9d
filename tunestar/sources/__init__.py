"""Sources and sinks: the given input tables, JSON loaders and stored tables."""
