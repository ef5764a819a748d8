"""Next-best-product ranking, customer segmentation and back-testing on Apache Spark."""

from offerloom.errors import (
    FitError,
    InputError,
    MissingColumnError,
    MissingTableError,
    NotEnoughDataError,
)
from offerloom.runtime import build_session
from offerloom.settings import Settings

__all__ = [
    "FitError",
    "InputError",
    "MissingColumnError",
    "MissingTableError",
    "NotEnoughDataError",
    "Settings",
    "build_session",
]
