"""Exceptions raised by jobs."""


class InputError(Exception):
    """A job's input is invalid; the message gives the details."""


class MissingTableError(InputError, FileNotFoundError):
    """A required input table or upstream stage output is missing."""


class MissingColumnError(InputError, ValueError):
    """A table is missing a required column."""


class NotEnoughDataError(InputError, ValueError):
    """The inputs are readable but contain too little data to process."""


class FitError(RuntimeError):
    """An optimiser failed to converge, so its model must not be used."""
