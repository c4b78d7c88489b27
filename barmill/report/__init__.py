"""The daily report and its variants for other periods, currencies and identifiers."""
