"""DataFrame-to-DataFrame operators over monthly series."""
