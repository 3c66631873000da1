"""Complete jobs over the claim extracts."""
