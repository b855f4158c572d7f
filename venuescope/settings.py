"""Constants shared by the jobs: the as-of date, the metro bounding box and
geodesy parameters."""

import datetime as _dt

# Date every "days since" and "recent" figure is measured against.
DEFAULT_AS_OF = _dt.date(2026, 12, 1)

# Inclusive metro bounding box used by the staging filters.
METRO_LAT_MIN, METRO_LAT_MAX = 41.5, 43.0
METRO_LNG_MIN, METRO_LNG_MAX = -72.0, -70.0

# Mean earth radius in metres used by both distance formulas.
EARTH_RADIUS_M = 6371000.0

# Metres per statute mile.
METRES_PER_MILE = 1609.34

# Default city centre used when a place name cannot be geocoded.
DEFAULT_CENTRE_LAT, DEFAULT_CENTRE_LNG = 42.3601, -71.0589
