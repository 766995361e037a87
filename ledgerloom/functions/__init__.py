"""Column expressions for scraped text, and small helpers that run inside Python tasks.

Malformed input returns null or a default value instead of raising an error.
"""

from pyspark import cloudpickle

from ledgerloom.functions import geometry, markup

# Pickle the helper modules by value so that executors do not need this package installed.
for _helpers in (
    geometry,
    markup,
):
    cloudpickle.register_pickle_by_value(_helpers)
