"""Sources and sinks: the typed source extract, target tables, manifests and the file store."""
