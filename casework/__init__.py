"""casework: Spark jobs for city service-request data.

Lands paged JSON feed pages as raw rows, cleans them and keeps the newest
version of each request, splits the result into lifecycle, place and
classification tables, checks data quality, refreshes incrementally, and
answers analyses about volumes, hotspots, agencies and resolution times.
"""

__version__ = "0.1.0"
