"""Query plans: pure DataFrame-to-DataFrame functions, grouped by subject."""
