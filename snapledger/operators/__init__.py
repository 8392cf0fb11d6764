"""DataFrame operators that work on any keyed table and are independent of storage paths."""
