"""Generic DataFrame operators reused by the domain jobs."""
