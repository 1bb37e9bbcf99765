"""runlens: pipeline-run monitoring on Spark.

Turns two append-only logs of nested run reports (the init log and the exec
log) into status reports -- a per-run overview, a per-step matrix and a
per-instance status -- plus the data-quality checks, ingestion jobs and
streaming refreshes around them.  Everything is expressed with the public
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

import sys

from pyspark import cloudpickle

from runlens.session import DEFAULT_AS_OF, as_timestamp, use_utc

# Python code that runs inside tasks (the JSON printer, per-partition
# summaries) is shipped by value with each job, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_AS_OF", "as_timestamp", "use_utc"]
