"""Shipping this package's task-side helpers to Python workers.

Functions run inside tasks (``mapInArrow`` helpers, data source readers and
writers) are pickled by value, so executors need no installed copy of the
package; only numpy and pyarrow must be present on the workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_by_value() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["tessera"])
        _done = True
