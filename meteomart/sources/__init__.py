"""Sources and sinks: CSV landing files, the serving table and catalog registration."""
