"""Spark-native species-occurrence and ecological-niche analytics.

The library turns delivered specimen records, area polygons, grid catalogues
and classified raster layers into a narrow presence relation
``(grid_id, kind, item, cell)`` and measures, scores, maps and cross-validates
how covariate species and climate bins co-occur with a target species.

Every public operator takes and returns Spark DataFrames; nothing is collected
to the driver except small catalogue rows (grid ids) and parameters.
"""

from biotope.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
