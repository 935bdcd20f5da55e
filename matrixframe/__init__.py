"""Vector, matrix and click-rate jobs on Spark DataFrames.

Matrices are DataFrames in one of three layouts. Indices are zero-based and record order is not significant.

* **Rows** ``(i, vec)``: one dense row per record.
* **Entries** ``(i, j, v)``: one cell per record. Missing cells are 0 and duplicate cells are summed.
* **Segments** ``(i, j0, vec)``: a contiguous slice of row ``i`` starting at column ``j0``, for very wide rows.

A **Vector** is ``(i, v)``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
