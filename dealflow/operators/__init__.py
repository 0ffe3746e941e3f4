"""operators of dealflow."""
