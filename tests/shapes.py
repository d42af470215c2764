"""Small helpers for shapes that tests build by hand."""

GEOM = "array<array<array<array<double>>>>"


def closed(*vertices):
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def box(x, y, w=1, h=1):
    return closed((x, y), (x, y + h), (x + w, y + h), (x + w, y))


def area(geom):
    def of_ring(ring):
        x0, y0 = ring[0]
        return abs(sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:]))) / 2
    return sum(of_ring(p[0]) - sum(map(of_ring, p[1:])) for p in geom or [])


def segments(geom):
    """The edges of a shape, each with its smaller end first."""
    return [tuple(sorted((tuple(a), tuple(b)))) for p in geom or [] for ring in p for a, b in zip(ring, ring[1:]) if a != b]


def layer(spark, shapes: dict):
    return spark.createDataFrame(list(shapes.items()), f"gid long, geom {GEOM}")
