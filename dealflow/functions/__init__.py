"""functions of dealflow."""
