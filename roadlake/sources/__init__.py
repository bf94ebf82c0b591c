"""Sources and sinks: lake tables, topic transports and the lake layout."""
