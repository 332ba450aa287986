"""Custom exceptions raised by tickloom jobs."""


class TickloomError(Exception):
    """Base class for this library's exceptions."""


class InvalidConfig(TickloomError, ValueError):
    """A configuration parameter has an invalid value."""


class InvalidTargets(TickloomError, ValueError):
    """Target rows violate a constraint required for backtesting."""


class MissingInput(TickloomError, FileNotFoundError):
    """A job's input does not exist or was only partially written."""


class FailedDownload(TickloomError):
    """A stored download contains no data and the job is running in strict mode."""


class JobStopped(TickloomError):
    """The job was stopped because the kill switch is enabled."""


class NotConverged(TickloomError, ArithmeticError):
    """An iterative fit did not converge within its iteration limit."""
