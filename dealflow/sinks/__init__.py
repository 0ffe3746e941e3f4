"""sinks of dealflow."""
