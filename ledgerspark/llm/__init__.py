"""Preparing training data for language models: corpus filters, search and packing.

Every operator takes and returns DataFrames and runs on whole tables. The jobs
in ``ledgerspark.llm.jobs`` apply them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package travel to executors by value, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
