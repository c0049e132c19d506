"""netcadastre: city network-inventory jobs on Spark.

The library keeps a telecom operator's city inventory (buildings, duct pits and
segments, cable-TV equipment, Ethernet switches) consistent with the snapshots
exported by the operations system, and derives the analytical tables built on
top of it: service-coverage roll-ups with convex outlines, zone tags by
point-in-polygon, equipment placement, parent links, aggregation roots and the
duct adjacency graph.

Every job is a function of DataFrames that returns a DataFrame; nothing is
collected to the driver.  Sub-packages:

* ``sources``   - reading tables and snapshot files, writing reports, publishing
* ``functions`` - column expressions (geometry, text rules, null-keeping arrays)
* ``operators`` - reusable relational building blocks (sync, lookup, zones, hull, graph)
* ``plans``     - the inventory jobs composed from the operators
* ``streaming`` - incremental snapshot ingestion with Structured Streaming
"""

__version__ = "0.1.0"
