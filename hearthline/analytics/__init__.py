"""Housing analytics, implemented as storage-agnostic DataFrame transformations."""
