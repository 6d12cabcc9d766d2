"""Exception types that callers can handle individually."""


class SwipesieveError(Exception):
    """Base class for all swipesieve errors."""


class SchemaMismatchError(SwipesieveError):
    """The input is missing a column required by a table, lookup or model."""


class TableExistsError(SwipesieveError):
    """The table to be created already exists."""


class TableNotFoundError(SwipesieveError):
    """The requested table or table version does not exist."""


class ModelNotFoundError(SwipesieveError):
    """No model version is in the requested stage."""


class TrainingError(SwipesieveError):
    """A model could not be fitted."""


class UnsafeLocationError(SwipesieveError):
    """A folder is not safe to write to or delete."""


class LostCheckpointError(SwipesieveError):
    """A stream has lost its checkpoint and would append all of its input again."""
