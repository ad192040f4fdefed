"""Spark-native loader and warehouse toolkit for football XML data feeds.

Three feeds arrive as XML files: squads (teams and players), results (fixtures,
scores, officials) and F24 (in-match events with their qualifiers).  This package
shreds them into flat rows, cleans them, resolves source identifiers to surrogate
keys, upserts only changed dimension rows, replaces resent events together with
their qualifiers, tracks and later repairs keys of facts that arrive before their
dimensions, and audits every load.  Everything is expressed as DataFrame plans so
that Catalyst and adaptive execution choose the physical strategy.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
