"""marquee: a Spark-native loader and analysis toolkit for film catalogues.

The package turns landed responses of a paged "popular titles" listing API and a
per-title credits API into complete movie, cast and crew snapshots, and offers
quality reports and analyses over the stored catalogue.  Every operator is a
``DataFrame -> DataFrame`` transformation; I/O lives in ``marquee.sources`` and
``marquee.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
