"""Entry points for a scheduler. Each takes its run date and targets, and is safe to retry."""
