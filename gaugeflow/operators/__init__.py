"""DataFrame transforms: validation, quarantine, profiling and reports."""
