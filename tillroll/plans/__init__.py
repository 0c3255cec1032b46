"""Report definitions: one function per business question or job."""
