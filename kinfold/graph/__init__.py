"""Algorithms for dependency graphs of any size, given as edge tables of `src`, `dst` and, if needed, `cost`."""
