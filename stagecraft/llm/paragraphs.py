"""Document fingerprints from which the differing paragraphs can be read back.

A fingerprint is an invertible Bloom lookup table: the digest of each distinct
paragraph goes into three of 24 cells, one for each of three hashes, and a cell
is the XOR of its digests. Subtracting two tables, which is XOR again, cancels
what the texts share. Digests carry a check sum, so a cell that holds a single
one gives it away; taking it out of its other cells uncovers more, until the
table is empty.

If too much differs for the table to empty, both texts are laid out again on a
larger one: up to 32 tables, each for its share of the digests, and so on for
those that still fail. So any difference is recovered whole, at a cost that
follows the number of paragraphs.

Everything is a column expression of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Paragraphs end at line breaks; long ones are cut at the ends of sentences.
BOUNDARY = r"\n|(?<=[.!?]) +"
CELL_BITS = 3
CELLS = 1 << CELL_BITS  # for each of the three hashes
CHECK_BITS = 16  # lowest bits of a digest; the next nine choose its cells, the rest its table
TABLES, LOAD = 32, 10  # most tables in place of a failed one; digests of both texts meant for each
LEVELS = 6


def _checked(value: Column) -> Column:
    """A digest of 48 bits and the check sum that belongs to them."""
    check = F.xxhash64(value).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))
    return F.shiftleft(value, CHECK_BITS).bitwiseOR(check)


def digests(text: Column, boundary: str = BOUNDARY) -> Column:
    """The digests of a text's distinct paragraphs; none for a null or empty text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), boundary), lambda part: part != "")
    short = F.transform(parts, lambda part: F.shiftrightunsigned(F.xxhash64(part), CHECK_BITS))
    return F.transform(F.array_distinct(short), _checked)


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_cell(digest: Column, k: int, cell: Column) -> Column:
    """Whether a digest's k-th hash is the cell."""
    return F.shiftrightunsigned(digest, CHECK_BITS + 3 * k).bitwiseAND(F.lit(CELLS - 1)) == cell


def table(own: Column) -> Column:
    """The cells of an array of digests, 8 for each hash."""
    numbers = F.array(*(F.lit(c).cast("long") for c in range(CELLS)))

    def cells(k: int) -> Column:
        return F.transform(numbers, lambda c: F.aggregate(own, F.lit(0).cast("long"), lambda cell, digest: F.when(_in_cell(digest, k, c), cell.bitwiseXOR(digest)).otherwise(cell)))

    return F.concat(*(cells(k) for k in range(3)))


def with_sketch(rows: DataFrame, text: Column, into: str) -> DataFrame:
    """`rows` with the digests and the cells of a text, as a struct column."""
    rows = rows.withColumn(into, digests(text))
    return rows.withColumn(into, F.struct(F.col(into).alias("digests"), table(F.col(into)).alias("cells")))


def fingerprint(sketch: str) -> Column:
    """The table of a sketch as text, equal for equal sets of paragraphs."""
    return F.array_join(F.transform(f"{sketch}.cells", lambda cell: F.hex(cell)), "-")


def _peeled(cells: Column) -> Column:
    """The digests in a difference of two tables, and whether it became empty."""
    state = lambda cells, found, last: F.struct(cells.alias("cells"), found.alias("found"), last.alias("last"))
    none = F.array().cast("array<bigint>")
    alone = lambda cell: (cell != 0) & (_checked(F.shiftrightunsigned(cell, CHECK_BITS)) == cell)

    def without(cells: Column, digests: Column) -> Column:
        def left(cell: Column, place: Column) -> Column:
            k, c = F.shiftright(place, CELL_BITS), place.bitwiseAND(F.lit(CELLS - 1)).cast("long")
            inside = lambda digest: F.call_function("shiftrightunsigned", digest, k * 3 + CHECK_BITS).bitwiseAND(F.lit(CELLS - 1)) == c
            return F.aggregate(digests, cell, lambda rest, digest: F.when(inside(digest), rest.bitwiseXOR(digest)).otherwise(rest))

        return F.transform(cells, left)

    def turn(now: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(now["cells"], alone))
        after = lambda got: F.when(F.size(got) == 0, state(now["cells"], now["found"], F.lit(True))).otherwise(state(without(now["cells"], got), F.concat(now["found"], got), F.lit(False)))
        return F.when(now["last"], now).otherwise(_let(single, after))

    turns = F.array(*(F.lit(k) for k in range(3 * CELLS)))  # each takes one digest at least
    done = lambda now: F.struct(now["found"].alias("found"), (~F.exists(now["cells"], lambda cell: cell != 0)).alias("whole"))
    return F.aggregate(turns, state(cells, none, F.lit(False)), turn, done)


def with_differences(rows: DataFrame, left: str, right: str, into: str) -> DataFrame:
    """`rows` with the digests that only one of two sketches holds, in no fixed order."""
    sides = lambda a, b, found, whole: F.struct(a.alias("a"), b.alias("b"), found.alias("found"), F.lit(whole).alias("whole"))
    none = F.array().cast("array<bigint>")

    def larger(a: Column, b: Column, level: int) -> Column:
        tables = F.least(F.lit(TABLES), F.greatest(F.lit(2), F.ceil((F.size(a) + F.size(b)) / LOAD).cast("int")))
        chosen = lambda own, k, n: F.filter(own, lambda digest: F.shiftrightunsigned(digest, CHECK_BITS + 9 + 5 * level) % n == k)
        return _let(tables, lambda n: F.transform(F.sequence(F.lit(0), n - 1), lambda k: sides(chosen(a, k, n), chosen(b, k, n), none, False)))

    def attempt(cells: Column, a: Column, b: Column, level: int) -> Column:
        return _let(_peeled(cells), lambda got: F.when(got["whole"], F.array(sides(none, none, got["found"], True))).otherwise(larger(a, b, level)))

    def again(level: int):
        # Tables are subtracted by XOR, so what both sides would add to theirs can go into one.
        return lambda pair: F.when(pair["whole"], F.array(pair)).otherwise(attempt(table(F.concat(pair["a"], pair["b"])), pair["a"], pair["b"], level))

    apart = F.zip_with(f"{left}.cells", f"{right}.cells", lambda a, b: a.bitwiseXOR(b))
    out = rows.withColumn(into, attempt(apart, F.col(f"{left}.digests"), F.col(f"{right}.digests"), 0))
    for level in range(1, LEVELS):
        out = out.withColumn(into, F.flatten(F.transform(into, again(level))))
    # What fails on every level has digests that agree in nearly all bits; those few are compared one by one.
    found = lambda pair: F.when(pair["whole"], pair["found"]).otherwise(F.concat(F.array_except(pair["a"], pair["b"]), F.array_except(pair["b"], pair["a"])))
    return out.withColumn(into, F.flatten(F.transform(into, found)))


def likeness(left: str, right: str, differences: str) -> Column:
    """Shared paragraphs among all paragraphs of two texts, 0 to 1; 1 for two texts without any."""
    total, apart = F.size(f"{left}.digests") + F.size(f"{right}.digests"), F.size(differences)
    return F.when(total == 0, F.lit(1.0)).otherwise((total - apart) / (total + apart))
