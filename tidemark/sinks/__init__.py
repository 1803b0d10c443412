"""Sinks: staging tables and versioned, date-partitioned replicas."""

from tidemark.sinks.replica import ReplicaStore, ReplicaVersion
from tidemark.sinks.staging import StagingTable, stage_changes

__all__ = ["ReplicaStore", "ReplicaVersion", "StagingTable", "stage_changes"]
