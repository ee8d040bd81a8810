"""Exceptions for user-correctable errors, as opposed to internal Spark or library failures."""


class LoadError(Exception):
    """Base exception for a rejected job. The message gives the reason."""


class ControlFileError(LoadError):
    """The control file is invalid."""


class MissingSourceError(LoadError):
    """No source was specified for a load, or the source directory does not exist."""


class TableNotFoundError(LoadError):
    """The requested table does not exist."""


class VersionNotFoundError(LoadError):
    """The requested table version does not exist."""


class SchemaMismatchError(LoadError):
    """A stored table's schema or primary key is incompatible with the requested operation."""


class AmbiguousMergeError(LoadError):
    """A batch contains duplicate keys and the target table is configured to reject such batches."""


class ConcurrentWriteError(LoadError):
    """Another writer has committed to the table since this write began."""
