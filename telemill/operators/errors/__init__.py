"""Error events, issues, affected users and stack traces."""
