"""Ship the Python code of grouped-map functions with the task.

Functions handed to ``applyInPandas`` or ``mapInPandas`` are normally pickled
by reference, so every executor would need this package installed.  Modules
registered here are pickled by value instead: the task carries their code and
executors only need PySpark, pandas and NumPy.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
