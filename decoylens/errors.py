"""Exceptions for failures that an operator can act on, as opposed to bugs."""


class DecoylensError(Exception):
    """Base class for all errors that the library raises intentionally."""


class ConfigurationError(DecoylensError):
    """A setting or argument is invalid or unsafe for the job."""


class MissingInputError(DecoylensError):
    """No data exists at a required input path."""


class TableContractError(DecoylensError):
    """A published table violates its data contract."""
