"""sources of dealflow."""
