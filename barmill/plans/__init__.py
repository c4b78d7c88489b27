"""The ledger of processed dates and the extraction plans derived from it."""
