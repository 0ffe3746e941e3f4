"""plans of dealflow."""
