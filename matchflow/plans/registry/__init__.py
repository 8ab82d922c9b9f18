"""Entity resolution for the feed's players and tournaments: linkage to public records and deduplication."""
