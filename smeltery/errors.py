"""Exception types that callers are expected to handle separately."""


class PermanentError(Exception):
    """A non-retryable failure."""


class SchemaDriftError(PermanentError):
    """Raised when incoming columns or types do not match the target schema."""


class TableError(PermanentError):
    """Raised when a lake table is missing or in an invalid state for the operation."""


class LayerError(Exception):
    """Raised when a layer fails permanently during a refresh and downstream layers are skipped."""

    def __init__(self, layer: str):
        super().__init__(f"the {layer} layer failed; later layers were not run")
        self.layer = layer
