"""Sources and sinks: the landing zone, the JSON archive and the stored tables."""
