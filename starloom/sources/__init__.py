"""Sources and sinks: feed tables, CSV extract files and stored model tables."""
