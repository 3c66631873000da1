"""Set-based building blocks for staging, dimensions and facts."""
