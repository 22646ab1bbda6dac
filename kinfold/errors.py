"""Exceptions raised by the library."""


class InvalidCall(ValueError):
    """An argument refers to something unknown or unsafe. Raised before anything is written."""


class CycleError(ValueError):
    """The dependency graph has a cycle, so no topological (child-before-parent) order exists."""


class VerificationError(RuntimeError):
    """A run's output does not reconcile with its input. The run is not published."""


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the same store first."""


class RunPaused(Exception):
    """Raised by a progress callback to stop a run while keeping its completed copies."""
