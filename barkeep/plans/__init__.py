"""Jobs that write: the versioned history table and the load plans."""
