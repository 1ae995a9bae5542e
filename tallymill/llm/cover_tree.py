"""Cover trees over unit vectors inside a task, and their dual traversal.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). Distances are Euclidean, which for unit vectors is
``sqrt(2 - 2 * cosine)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges

# Bounds are widened by this much, so that rounding never decides a pair.
TOLERANCE = 1e-6

_MIN_RADIUS = 1e-4
_ROWS_PER_BATCH = 256
# A cosine on its own costs about as much as this many in a product of matrices.
_UNBATCHED_COSINE_COST = 64


@dataclass(frozen=True)
class CoverTree:
    """Points in an order in which each node is a range that begins with its centre.

    Each level has the offsets of its nodes, and the distance from each centre to the farthest
    point below it. The first level is the root, and the last has a node for each point.
    """

    points: np.ndarray
    offsets: list[np.ndarray]
    radii: list[np.ndarray]
    _sketches: dict[tuple[int, float], np.ndarray] = field(
        default_factory=dict, init=False
    )

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        depth = min(depth, len(self.offsets) - 1)
        return self.offsets[depth], self.radii[depth]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes one level down, and for each the place of its parent in ``nodes``."""
        above = self.level(depth)[0]
        below = self.level(depth + 1)[0]
        first = np.searchsorted(below, above[nodes])
        end = np.searchsorted(below, above[nodes + 1])
        return ranges(first, end - first), offsets_to_row_indices(
            lengths_to_offsets(end - first)
        )

    def sketches(self, depth: int, reach: float) -> np.ndarray:
        """The sketches of a level's balls, made once for all the trees that this one meets."""
        if (depth, reach) not in self._sketches:
            offsets, radii = self.level(depth)
            self._sketches[depth, reach] = sketch_balls(
                self.points[offsets[:-1]], radii, reach
            )
        return self._sketches[depth, reach]


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Finite, non-zero rows at length 1, in double precision and safe from overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sketch_balls(centres: np.ndarray, radii: np.ndarray, reach: float) -> np.ndarray:
    """For ``may_reach``, each ball in single precision and half as many numbers as its centre.

    A centre keeps its first components and the length of the rest, which never moves two centres
    further apart. Each ball grows by half the reach, so that balls within reach touch.
    """
    head, tail = np.split(centres, [max(centres.shape[1] // 2 - 4, 12)], axis=1)
    grown = radii + (reach + TOLERANCE) / 2
    terms = [
        np.linalg.norm(tail, axis=1),
        grown,
        (grown**2 - 1) / 2,
        np.ones(len(grown)),
    ]
    return np.column_stack([head, *terms]).astype(np.float32)


def may_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For all pairs of sketches, false only if the two balls are certainly out of reach.

    Balls of radii p and q touch if ``cosine + p * q + (p * p - 1) / 2 + (q * q - 1) / 2 >= 0``,
    which is one dot product. The margin exceeds all that single precision can lose in it.
    """
    margin = 32 * np.finfo(np.float32).eps * left.shape[1]
    return np.hstack([left[:, :-2], left[:, :-3:-1]]) @ right.T >= -margin


def farthest_first(points: np.ndarray, n_centres: int) -> list[int]:
    """A greedy net: the first point, and then always the one farthest from those chosen."""
    centres = []
    closest = np.full(len(points), -np.inf)
    for _ in range(min(n_centres, len(points))):
        centres.append(int(closest.argmin()))
        closest = np.maximum(closest, points @ points[centres[-1]])
        closest[centres[-1]] = np.inf
    return centres


def build_tree(points: np.ndarray, reach: float) -> tuple[np.ndarray, CoverTree]:
    """Arrange unit vectors in a tree. Returns their order in it, and the tree.

    The covering radius halves from level to level and passes through ``reach``, the distance that
    will be searched for. A node's centre is also that of its first child, and its children's
    centres lie more than their covering radius apart.
    """
    order = np.arange(len(points))
    offsets = np.array([0, len(points)])
    reach = max(reach, _MIN_RADIUS)
    cover = reach * 2 ** np.ceil(np.log2(2 / reach))
    levels = []
    while True:
        gaps = np.linalg.norm(
            points[order] - points[order[offsets[offsets_to_row_indices(offsets)]]],
            axis=1,
        )
        radii = np.maximum.reduceat(gaps, offsets[:-1])
        levels.append((offsets, radii))
        if len(radii) == len(points):
            return order, CoverTree(points[order], *map(list, zip(*levels)))
        if radii.max() <= _MIN_RADIUS:
            offsets = np.arange(len(points) + 1)
            continue
        while cover >= radii.max():
            cover /= 2
        cuts = [offsets]
        for node in np.flatnonzero(radii > cover):
            members = order[offsets[node] : offsets[node + 1]]
            children = _greedy_cover(points[members], cover)
            members[:] = members[np.argsort(children, kind="stable")]
            cuts.append(offsets[node] + np.cumsum(np.bincount(children)))
        offsets = np.unique(np.concatenate(cuts))
        cover = cover / 2


def find_similar_ranges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[np.ndarray]:
    """All pairs of points, one of each tree, whose cosine reaches the threshold, once each.

    They come as arrays with the rows left start, left end, right start and right end: every point
    of a left range is linked with every point of its right range. Two nodes are dropped if their
    balls are out of reach, reported whole if the balls are wholly within reach, and else opened.
    When a tree meets itself, each point is linked with itself too. Sketches drop most pairs of
    nodes cheaply; whatever they leave is decided in double precision.
    """
    reach = cosine_to_distance(threshold)

    def descend(
        depth: int, lefts: np.ndarray, rights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compare the children of these pairs of nodes."""
        lefts, left_places = np.unique(lefts, return_inverse=True)
        rights, right_places = np.unique(rights, return_inverse=True)
        is_open = np.zeros((len(lefts), len(rights)), bool)
        is_open[left_places, right_places] = True
        rows, row_parents = left.children(depth, lefts)
        columns, column_parents = right.children(depth, rights)
        left_offsets, left_radii = left.level(depth + 1)
        right_offsets, right_radii = right.level(depth + 1)
        sketches = right.sketches(depth + 1, reach)[columns]
        widest = right_radii[columns].max()
        centres = right_offsets[columns]

        for done in range(0, len(rows), _ROWS_PER_BATCH):
            part = rows[done : done + _ROWS_PER_BATCH]
            candidates = may_overlap(left.sketches(depth + 1, reach)[part], sketches)
            least = 1 - (reach + left_radii[part] + widest + TOLERANCE) ** 2 / 2
            at, to, cosines = _find_close_pairs(
                left.points[left_offsets[part]],
                right.points,
                centres,
                candidates,
                least,
            )
            asked = is_open[row_parents[done + at], column_parents[to]]
            if not asked.any():
                continue
            cosine = cosines[asked]
            a = part[at[asked]]
            b = columns[to[asked]]

            bounds = np.stack(
                [
                    left_offsets[a],
                    left_offsets[a + 1],
                    right_offsets[b],
                    right_offsets[b + 1],
                ]
            )
            are_points = (bounds[1] - bounds[0] == 1) & (bounds[3] - bounds[2] == 1)
            distance = cosine_to_distance(cosine)
            spread = left_radii[a] + right_radii[b] + TOLERANCE
            is_link = (cosine >= threshold) | ((a == b) & (left is right))
            is_within = np.where(are_points, is_link, distance + spread <= reach)
            if is_within.any():
                yield bounds[:, is_within]
            is_unclear = ~are_points & ~is_within & (distance - spread <= reach)
            if is_unclear.any():
                yield from descend(depth + 1, a[is_unclear], b[is_unclear])

    root = np.zeros(1, np.int64)
    return descend(0, root, root)


def _find_close_pairs(
    rows: np.ndarray,
    points: np.ndarray,
    columns: np.ndarray,
    candidates: np.ndarray,
    least: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and cosine of the candidates that reach their row's least cosine.

    ``rows`` are vectors, and ``columns`` are places in ``points``.
    """
    if np.count_nonzero(candidates) * _UNBATCHED_COSINE_COST > candidates.size:
        cosines = rows @ points[columns].T
        at, to = np.divmod(
            np.flatnonzero(candidates & (cosines >= least[:, None])), len(columns)
        )
        return at, to, cosines[at, to]
    busy = np.flatnonzero(candidates.any(axis=1))
    at, to = np.divmod(np.flatnonzero(candidates[busy]), len(columns))
    at = busy[at]
    cosines = np.einsum("ij,ij->i", rows[at], points[columns[to]])
    is_close = cosines >= least[at]
    return at[is_close], to[is_close], cosines[is_close]


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """The ball of each point, when the first point that is not yet covered centres the next."""
    balls = np.full(len(points), len(points))
    for centre in range(len(points)):
        if balls[centre] > centre:
            near = centre + np.flatnonzero(
                points[centre:] @ points[centre] >= 1 - radius**2 / 2
            )
            balls[near] = np.minimum(balls[near], centre)
    return balls
