"""Default parameters for the predefined jobs.

Values are fixed rather than random so that results are comparable across runs and systems.
"""

from pyspark.sql import SparkSession

from trisketch.functions.hashing import LinearHash
from trisketch.functions.interval import Interval
from trisketch.functions.sketch_spec import SketchSpec
from trisketch.sources.scratch import scratch_path

# Linear hash coefficients (a, b): five for vertex colors and sketch buckets, and five for signs.
BUCKET_COEFFICIENTS = (
    (1237, 4021),
    (5003, 77),
    (2718, 3141),
    (7919, 6007),
    (313, 8000),
)
SIGN_COEFFICIENTS = ((4567, 89), (101, 7001), (6553, 1024), (3571, 555), (2024, 4242))

COLORINGS = tuple(LinearHash(a, b) for a, b in BUCKET_COEFFICIENTS)
COLORING = COLORINGS[0]
COLORS = 4
SEED = 42

SKETCH = SketchSpec(
    1024, COLORINGS, tuple(LinearHash(a, b) for a, b in SIGN_COEFFICIENTS)
)
INTERVAL = Interval(1, 10**12)
TOP_K = 10

# Minimum number of deliveries to split a table of numbered batches into, regardless of its size.
MIN_DELIVERIES = 3


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in scratch space."""
    return output_dir or str(scratch_path(spark, "output"))
