"""Column expressions. None of them depends on ANSI mode or on the session time zone."""
