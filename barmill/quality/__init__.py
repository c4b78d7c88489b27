"""Data quality checks for validity, plausibility, completeness, timeliness and consistency."""
