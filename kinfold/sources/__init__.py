"""Table sources and sinks: folders, catalog schemas, databases and table stores."""
