"""DataFrame operators of the meter, page and entity-tagging workloads."""
