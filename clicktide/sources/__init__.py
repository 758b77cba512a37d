"""Data sources and sinks: files, databases and restartable stores."""
