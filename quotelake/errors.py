"""Exception types that callers can handle individually."""


class QuoteLakeError(Exception):
    """Base class for this library's exceptions."""


class InvalidRequest(QuoteLakeError):
    """A load request has an invalid date or no tickers."""


class SchemaMismatch(QuoteLakeError):
    """A feed or batch is missing a required column or is incompatible with the target table's schema."""


class ProviderFailure(QuoteLakeError):
    """The provider returned no parseable response. A day without quotes is not a failure."""


class LateDeliveries(QuoteLakeError):
    """Rows arrived behind a stream's watermark and were excluded from its results."""


class TableNotFound(QuoteLakeError):
    """The table does not exist in the catalog."""


class UnknownVersion(QuoteLakeError):
    """A commit id, tag or timestamp does not resolve to a table version."""


class RefUpdateRejected(QuoteLakeError):
    """The requested branch or tag update is not allowed. Nothing was changed."""


class CommitConflict(QuoteLakeError):
    """A concurrent writer updated the branch first. No changes from this write are visible."""
