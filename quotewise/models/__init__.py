"""Per-series numeric kernels (NumPy only) that Spark runs inside applyInPandas.

The modules here import nothing from the rest of the package. ``ship`` makes
cloudpickle send a module's functions by value, so Python workers can run them
even when the package is not installed on the executors.
"""

from __future__ import annotations

import types


def ship(module: types.ModuleType) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
