"""creatorlens: creator-campaign measurement on Spark.

Landed video-platform responses and exports become one analytics table of
posts; creators are scored and a set of report views and a readout are
derived from it.  Every step is a DataFrame function built from native Spark
expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
