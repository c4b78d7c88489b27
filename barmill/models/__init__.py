"""Models trained on valid bars. All results are deterministic."""
