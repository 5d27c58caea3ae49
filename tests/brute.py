"""Plain-Python geometry used as an independent check of the Spark jobs."""

from __future__ import annotations


def rings_of(geometry):
    return [ring for part in (geometry or []) for ring in (part or [])]


def vertices_of(geometry):
    return [p for ring in rings_of(geometry) for p in ring]


def point_on_surface(geometry):
    """Scan-line interior point: widest inside span at a line through no vertex."""
    ys = [p["y"] for p in vertices_of(geometry)]
    ymin, ymax = min(ys), max(ys)
    mid = (ymin + ymax) / 2
    lo = max([y for y in ys if y <= mid], default=ymin)
    hi = min([y for y in ys if y > mid], default=ymax)
    line = (lo + hi) / 2
    xs = []
    for ring in rings_of(geometry):
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > line) != (b["y"] > line):
                xs.append(a["x"] + (line - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]))
    xs.sort()
    spans = [(xs[2 * k + 1] - xs[2 * k], (xs[2 * k] + xs[2 * k + 1]) / 2)
             for k in range(len(xs) // 2)]
    widest = max(w for w, _ in spans)
    return next(m for w, m in spans if w == widest), line


def contains(geometry, x, y):
    """Even-odd containment over all rings, border included."""
    inside = False
    for ring in rings_of(geometry):
        for a, b in zip(ring, ring[1:]):
            x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x:
                inside = not inside
    return inside
