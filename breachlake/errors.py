"""Errors raised when a load refuses its input."""

from __future__ import annotations


class LoadRejected(Exception):
    """A gate failed: nothing of this load is published.

    ``gate`` names the violated check; ``details`` holds a bounded sample of the violations.
    """

    def __init__(self, gate: str, message: str, details: list | None = None):
        self.gate = gate
        self.details = details or []
        text = f"{gate}: {message}"
        if self.details:
            text += " e.g. " + "; ".join(str(d) for d in self.details[:10])
        super().__init__(text)


class VersionConflict(RuntimeError):
    """Another load published the version that this one was about to publish."""
