"""DataFrame operators shared across jobs, designed to handle heavily skewed keys."""
