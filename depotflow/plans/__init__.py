"""Load jobs. Each reads one type of input, quarantines invalid records and writes a keyed table."""
