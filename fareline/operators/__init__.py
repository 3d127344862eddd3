"""DataFrame-to-DataFrame operators: trip transforms, windows, scans, checks, nesting."""
