"""Business metrics and host readings."""
