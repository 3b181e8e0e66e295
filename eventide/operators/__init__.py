"""DataFrame-to-DataFrame operators: parsing, text, routing, windows,
lateness, joins, skew-safe running aggregates, keyed history, feedback
loops and caller-function runners."""
