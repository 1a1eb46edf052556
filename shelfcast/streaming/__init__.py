"""Jobs that incrementally update tables from streams or batch loads."""
