"""A bounded memory for the results of a function."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Results of a function of one value, kept up to a limit and then begun anew."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        found = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = found
        return found
