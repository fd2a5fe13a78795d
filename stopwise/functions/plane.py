"""Planar geometry for points and line segments."""


def segment_distance(
    x: str, y: str, start_x: str, start_y: str, dx: str, dy: str
) -> str:
    """Return SQL for the distance from a point to a line segment, including its endpoints.

    The segment extends from its start by ``dx`` and ``dy``. A zero-length segment is treated as its start point.
    """
    projection = f"(({x} - {start_x}) * {dx} + ({y} - {start_y}) * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1e-300D)"
    fraction = f"least(greatest({projection}, 0D), 1D)"
    return f"sqrt(pow({start_x} - {x} + {fraction} * {dx}, 2D) + pow({start_y} - {y} + {fraction} * {dy}, 2D))"
