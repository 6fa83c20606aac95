"""Make this package's Python code usable inside Spark tasks.

Functions and classes that run on executors (the SQLite reader, grouped-map
functions) are pickled by value, so executors need no installed copy of the
package; a cluster that installs it everywhere loses nothing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_registered = False


def ship_package() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["quotaflow"])
        _registered = True
