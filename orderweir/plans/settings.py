"""Shared settings for the built-in queries."""

from datetime import datetime, timezone

# Target index and mapping type for bulk actions.
INDEX_NAME = "myindexname"
DOC_TYPE = "esTypeName"

# Fixed timestamp and its string form, for queries whose results must be deterministic.
FIXED_CLOCK = datetime(2021, 6, 25, 16, 16, 1, 123_000, timezone.utc)
FIXED_CLOCK_TEXT = "2021-06-25T16:16:01.123Z[GMT]"
