"""Table schemas, file and topic sources and sinks, saved-model folders."""
