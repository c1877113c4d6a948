"""Exception types for errors that callers can handle."""


class RegionRiskError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingInputError(RegionRiskError, FileNotFoundError):
    """A required input path is missing or empty."""


class InvalidInputError(RegionRiskError, ValueError):
    """An input exists but does not match the schema or format that the job expects."""


class TooFewDistrictsError(InvalidInputError):
    """There are fewer distinct feature rows than clusters to fit."""


class ConfigurationError(RegionRiskError, RuntimeError):
    """The Spark session is missing a required setting."""
