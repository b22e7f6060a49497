"""The forecasters and the vintage store."""
