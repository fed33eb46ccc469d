"""keyflow: keyed event-log analytics on Spark.

Batch and Structured Streaming jobs over append-only keyed logs (``seq, key,
value, ts``): delimited preference lines counted per current choice, JSON
transactions folded into account balances, compacted topics read as tables,
and the consumer positions that say how far each application has read.

Every operator is a plain ``DataFrame -> DataFrame`` function, so jobs compose
with ``DataFrame.transform`` and Catalyst plans the whole pipeline.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run inside tasks (grouped-map state
# functions, vectorized UDFs) travel with the task by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
