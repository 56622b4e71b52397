"""Assemble polygons from shapefile and map service rings: exterior rings are clockwise, holes counterclockwise."""

import numpy as np

Ring = list[tuple[float, float]]


def assemble_polygons(rings: list[Ring]) -> tuple[list[list[Ring]], bool]:
    """Assign each hole to the smallest exterior ring that contains it.

    Return the polygons and whether there were any orphan holes, which become standalone polygons.
    """
    coords = [np.array(ring, float).reshape(-1, 2) for ring in rings]
    areas = np.array(
        [
            np.diff(ring[:, 0]) @ (ring[1:, 1] + ring[:-1, 1] - 2 * ring[:1, 1])
            for ring in coords
        ]
    )
    bboxes = np.array(
        [
            [*ring.min(axis=0, initial=np.inf), *-ring.max(axis=0, initial=-np.inf)]
            for ring in coords
        ]
    )
    exteriors = np.array(sorted(np.flatnonzero(areas > 0), key=areas.__getitem__), int)
    polygons = {i: [rings[i]] for i in exteriors}
    for i in np.flatnonzero(~(areas > 0)):
        candidates = exteriors[
            (areas[exteriors] >= -areas[i])
            & (bboxes[exteriors] <= bboxes[i]).all(axis=1)
        ]
        enclosing = (
            candidate
            for candidate in candidates
            if _encloses(coords[candidate], coords[i])
        )
        polygons.setdefault(next(enclosing, i), []).append(rings[i])
    return [polygons[i] for i in sorted(polygons)], len(polygons) > len(exteriors)


def _encloses(exterior: np.ndarray, hole: np.ndarray) -> bool:
    """Test containment with one edge midpoint, which suffices as rings may touch at vertices but not along edges."""
    x, y = (hole[0] + hole[(hole != hole[0]).any(axis=1).argmax()]) / 2
    crossing_edges = np.flatnonzero(np.diff(exterior[:, 1] > y))
    (x1, y1), (x2, y2) = exterior[crossing_edges].T, exterior[crossing_edges + 1].T
    return np.count_nonzero(x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 == 1
