"""Column expressions for pairs and triples of vertex ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct, avoiding the repeated scans of a union."""
    return F.inline(F.array(*structs))


def ordered_pair(x: Column | str, y: Column | str) -> list[Column]:
    """Sort two ids into columns ``a <= b``."""
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def ordered_triple(x: str, y: str, z: str) -> list[Column]:
    """Sort three ids into columns ``a <= b <= c``."""
    middle = F.greatest(F.least(x, y), F.least(F.greatest(x, y), z))
    return [
        F.least(x, y, z).alias("a"),
        middle.alias("b"),
        F.greatest(x, y, z).alias("c"),
    ]


def pair_count(n: Column | str) -> Column:
    """Count the unordered pairs of ``n`` items. The even factor is halved first to avoid intermediate overflow."""
    n = _column(n)
    return F.shiftright(n, 1) * (n - 1).bitwiseOR(1)


def precedes_by_degree(x: str, y: str) -> Column:
    """Check whether vertex ``x`` precedes ``y`` by degree, then id. Reads columns ``degree_<x>`` and ``degree_<y>``."""
    degree_x = F.col(f"degree_{x}")
    degree_y = F.col(f"degree_{y}")
    return (degree_x < degree_y) | ((degree_x == degree_y) & (F.col(x) < F.col(y)))
