"""Writers: snapshot batches, the event log, rejects and published tables."""
