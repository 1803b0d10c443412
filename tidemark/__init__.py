"""tidemark: keep analytical replicas in step with their sources through change data capture.

A replica starts as a snapshot of its source. Later runs read a range of the
source's change log, keep the newest change per key and apply it as a delete,
update or insert. Checkpoints of log positions make every run resumable and
safe to repeat. Everything is expressed as Spark DataFrame operations, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
