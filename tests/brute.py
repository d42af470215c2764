"""Brute-force references: plain Python geometry over the raw nested lists.

Orientation tests run in floating point and fall back to exact rational
arithmetic on the stored doubles whenever the float result is near zero.
"""

from fractions import Fraction


def _orient(ax, ay, bx, by, px, py):
    v = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    if abs(v) > 1e-9:
        return 1 if v > 0 else -1
    e = (Fraction(bx) - Fraction(ax)) * (Fraction(py) - Fraction(ay)) - (
        Fraction(by) - Fraction(ay)) * (Fraction(px) - Fraction(ax))
    return (e > 0) - (e < 0)


def _ring_location(px, py, ring):
    """2 inside, 1 on the ring, 0 outside (even-odd crossing)."""
    inside = False
    n = len(ring)
    for i in range(n):
        ax, ay = ring[i]
        bx, by = ring[(i + 1) % n]
        if (ax, ay) == (bx, by):
            continue
        if min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            if _orient(ax, ay, bx, by, px, py) == 0:
                return 1
        if (ay > py) != (by > py):
            o = _orient(ax, ay, bx, by, px, py)
            if (by > ay and o > 0) or (by < ay and o < 0):
                inside = not inside
    return 2 if inside else 0


def locate(px, py, geom):
    boundary = False
    for poly in geom:
        if not poly:
            continue
        s = _ring_location(px, py, poly[0])
        if s == 1:
            boundary = True
            continue
        if s == 0:
            continue
        where = 2
        for hole in poly[1:]:
            h = _ring_location(px, py, hole)
            if h == 1:
                where = 1
                break
            if h == 2:
                where = 0
                break
        if where == 2:
            return 2
        if where == 1:
            boundary = True
    return 1 if boundary else 0


def bbox(geom):
    xs = [v[0] for p in geom for r in p for v in r]
    ys = [v[1] for p in geom for r in p for v in r]
    return (min(xs), min(ys), max(xs), max(ys)) if xs else None


def ring_area2(ring):
    s = 0.0
    n = len(ring)
    for i in range(n):
        ax, ay = ring[i]
        bx, by = ring[(i + 1) % n]
        s += ax * by - bx * ay
    return s


def area(geom):
    total = 0.0
    for poly in geom:
        for i, r in enumerate(poly):
            a = abs(ring_area2(r)) / 2
            total += a if i == 0 else -a
    return total


def centroid(geom):
    a_sum = mx = my = 0.0
    for poly in geom:
        for i, r in enumerate(poly):
            a2 = ring_area2(r)
            cx = cy = 0.0
            n = len(r)
            for j in range(n):
                ax, ay = r[j]
                bx, by = r[(j + 1) % n]
                c = ax * by - bx * ay
                cx += (ax + bx) * c
                cy += (ay + by) * c
            sign = (1 if a2 >= 0 else -1) * (1 if i == 0 else -1)
            a_sum += sign * a2
            mx += sign * cx
            my += sign * cy
    if a_sum == 0:
        return None
    return mx / (3 * a_sum), my / (3 * a_sum)


def point_of(p):
    if p is None or len(p) != 2:
        return None
    x, y = p
    if x is None or y is None or x != x or y != y or abs(x) == float("inf") or abs(y) == float("inf"):
        return None
    return x, y


def _edges(geom):
    for poly in geom:
        for ring in poly:
            for i in range(len(ring) - 1):
                yield ring[i], ring[i + 1]


def _segments_meet(a, b, c, d):
    o1, o2 = _orient(*a, *b, *c), _orient(*a, *b, *d)
    o3, o4 = _orient(*c, *d, *a), _orient(*c, *d, *b)
    if o1 != o2 and o3 != o4:
        return True

    def within(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    return ((o1 == 0 and within(a, b, c)) or (o2 == 0 and within(a, b, d))
            or (o3 == 0 and within(c, d, a)) or (o4 == 0 and within(c, d, b)))


def intersects(g1, g2):
    """True when two areas share a point: crossing or touching edges, or one inside the other."""
    b1, b2 = bbox(g1), bbox(g2)
    if b1 is None or b2 is None or b1[2] < b2[0] or b2[2] < b1[0] or b1[3] < b2[1] or b2[3] < b1[1]:
        return False
    other = [(c, d, min(c[0], d[0]), max(c[0], d[0]), min(c[1], d[1]), max(c[1], d[1])) for c, d in _edges(g2)]
    for a, b in _edges(g1):
        x0, x1, y0, y1 = min(a[0], b[0]), max(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1])
        for c, d, u0, u1, v0, v1 in other:
            if u1 >= x0 and x1 >= u0 and v1 >= y0 and y1 >= v0 and _segments_meet(a, b, c, d):
                return True
    v = g1[0][0][0]
    if locate(v[0], v[1], g2) > 0:
        return True
    v = g2[0][0][0]
    return locate(v[0], v[1], g1) > 0
