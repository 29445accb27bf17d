"""Writers: ``(key,value)`` text pairs, JSON documents, keyed-store puts, topic logs and batch logs."""
