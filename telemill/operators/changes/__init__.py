"""Feature flag, config and deployment changes, and their impact on errors."""
