"""Scheduled report jobs: plan from the ledger, extract, aggregate, publish and record progress."""
