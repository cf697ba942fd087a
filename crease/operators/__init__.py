"""DataFrame-to-DataFrame operators over current balls, sheets and records."""
