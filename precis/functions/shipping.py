"""Ship Python task code with the job.

Functions that run inside pandas tasks are pickled by value, so executors
need no installed copy of this package, only numpy and pandas.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
