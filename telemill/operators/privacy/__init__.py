"""PII scrubbing, pseudonymization and strict-privacy publishing."""
