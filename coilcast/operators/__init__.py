"""DataFrame operators that process all series at once and make no assumptions about series size."""
