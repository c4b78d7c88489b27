"""Revisions to stored data: re-sent and corrected bars, late-arriving bars and reloads."""
