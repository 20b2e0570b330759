"""campflow: origin-destination flow analytics for park reservations on a road network.

The library turns raw reservation exports, ZIP code points, map line layers and a
study-area boundary into daily people counts per facility and per driving-day route
segment.  Every stage is a DataFrame-to-DataFrame function, so the work is planned by
Catalyst and runs on the cluster; see ``campflow.plans.pipeline`` for the composed jobs.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (EWKB decoding, line
# simplification, nearest-centre labelling, graph search) are shipped by value,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
