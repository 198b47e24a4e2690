"""DataFrame-to-DataFrame operators: scans, batches, windows, sessions, joins."""
