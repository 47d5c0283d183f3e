"""loam: Spark-native analytics for soil-moisture station networks and the imagery over them.

The library turns raw station readings, sensor metadata, archive text lines and
satellite catalogues (all as Spark tables) into analysis tables: quality-masked
daily statistics, site roll-ups, coverage reports, recovered station
coordinates, optical indices, terrain-corrected radar backscatter and
date-aligned satellite series.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.
"""

__version__ = "0.1.0"
