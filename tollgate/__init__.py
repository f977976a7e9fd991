"""tollgate: a Spark-native audit of how a road toll changes taxi travel.

The package turns two fleets' raw monthly trip records, a zone lookup, a
listing of delivered files and stored rainfall responses into the figures of
a toll audit: surcharge revenue, surcharge leakage, first-quarter volume and
speed before and after the toll, implausible ("ghost") trips, tipping and the
sensitivity of demand to rain.

Every analysis is a plain ``DataFrame -> DataFrame`` function over one
canonical trip schema, so Catalyst sees one declarative plan per result and
pushes filters and column pruning into the Parquet scans.
"""

from tollgate.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
