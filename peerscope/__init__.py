"""Peer-group ranking analytics on yearly panels, as Spark DataFrame jobs.

Entities (municipalities) are scored on indicators grouped in dimensions,
period by period, and ranked inside their region and subregion. The package
ingests raw deliveries, keeps the current version of every row, builds the
summary marts and answers the report queries for every entity in one plan.
"""

from peerscope.schema import DIMENSIONS, SCORES

__all__ = ["DIMENSIONS", "SCORES"]
