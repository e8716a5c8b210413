"""Geospatial expressions based on a spherical Earth model."""

EARTH_RADIUS_M = 6_371_000

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def to_cartesian(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous at the antimeridian and poles."""
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": f"{parallel_radius} * cos(radians({longitude}))",
        "y": f"{parallel_radius} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
    }


def arc_length(chord_length: str) -> str:
    """Convert a straight-line (chord) distance in metres to a great-circle distance."""
    return (
        f"{2 * EARTH_RADIUS_M} * asin(least({chord_length} / {2 * EARTH_RADIUS_M}, 1D))"
    )
