"""Exceptions raised for expected job failures."""


class JobError(Exception):
    """Base class for all tallyhouse errors."""


class MissingInputError(JobError):
    """An input does not exist or was only partially written."""


class EmptyInputError(JobError):
    """An input has no rows, so the existing output is not overwritten."""


class InvalidDatesError(JobError):
    """A date string could not be parsed in strict mode."""


class LoadMismatchError(JobError):
    """The data read back after a load does not match the data written."""


class BatchOrderError(JobError):
    """A batch arrived out of order, after a higher batch ID was committed."""


class RunActiveError(JobError):
    """Another run is active on the same output root."""


class RunStoppedError(JobError):
    """The run was stopped on request and can be resumed."""
