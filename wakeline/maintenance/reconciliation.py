"""Reconcile written output against its input."""


class ReconciliationError(RuntimeError):
    """Raised when written output does not reconcile with its input."""


def reconcile(check_name: str, expected: object, actual: object) -> None:
    """Raise ``ReconciliationError`` if ``actual`` differs from ``expected``."""
    if expected != actual:
        raise ReconciliationError(f"{check_name}: expected {expected}, found {actual}")
