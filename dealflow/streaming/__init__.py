"""streaming of dealflow."""
