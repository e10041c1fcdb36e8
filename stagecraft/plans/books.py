"""Book catalog XML jobs: tree loads, shredding under constraints and exploration.

Documents are catalog bodies that are well-formed XML without a document
type.  They are parsed once per job into ordered element trees (variant) and
written to a table, so the Python parse never runs twice; every later step is
a native expression over the trees.

*Candidates* are the child elements of each root, whatever their tag; a root
with no child element gives one all-NULL candidate.  Each column is the text
of the candidate's first direct child with that tag.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import xmltree as X
from ..operators.diff import consecutive_pairs
from ..operators.merge import latest_per_key, merge_latest
from ..operators.sketches import heavy_hitters
from ..sources.stage import CATALOG, CATALOG_TARGET, Stage
from ..sources.xml import parse_documents, parse_once
from ..warehouse import Warehouse, duplicate_keys
from .analytics import normalize_text

BOOK_FIELDS = [
    ("book_id", "id"),
    ("author", "author"),
    ("title", "title"),
    ("genre", "genre"),
    ("price", "price"),
    ("publish_date", "publish_date"),
    ("description", "description"),
]
BOOKS_DDL = (
    "book_id VARCHAR(20) NOT NULL, author VARCHAR(50), title VARCHAR(50), genre VARCHAR(20), "
    "price DECIMAL(10,2), publish_date DATE, description VARCHAR(255)"
)
LIMITS = {"author": 50, "title": 50, "genre": 20, "description": 255}
REJECT_DDL = "path STRING, child_index INT, book_id STRING, reason STRING"
TREES_DDL = "path STRING, xml_data VARIANT"
SKIPPED_DDL = "path STRING, file_id BIGINT, reason STRING"

_MONEY = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parsed(stage: Stage, current: bool = True) -> DataFrame:
    """Catalog versions with ``tree``, ``earlier`` and ``error``, checkpointed so the parse runs once."""
    versions = stage.current(CATALOG) if current else stage.versions(CATALOG)
    docs = versions.select("file_id", "path", "landed_at").join(stage.xml_files, "file_id")
    return parse_once(docs, parse_documents)


def documents(stage: Stage, current: bool = True) -> DataFrame:
    """Qualifying documents: path, file_id, landed_at, tree, earlier; several rows for one too large for one tree."""
    return parsed(stage, current).where(F.col("tree").isNotNull()).drop("error")


def candidates(docs: DataFrame) -> DataFrame:
    """One row per root child (any tag), or one all-NULL row for a childless root.

    Adds ``child_index`` and ``child`` (the element, NULL for the all-NULL row).
    """
    kids = X.children(F.col("tree"))
    slots = F.when(F.size(kids) > 0, kids).otherwise(F.array(F.lit(None).cast("variant")))
    rows = docs.select("*", F.posexplode(slots).alias("_at", "child"))
    return rows.withColumn("child_index", F.col("earlier") + F.col("_at")).drop("_at")


def candidate_texts(cands: DataFrame) -> DataFrame:
    """The raw text of each book field of each candidate (NULL if absent, '' if empty)."""
    return cands.select("*", *[X.child_text(F.col("child"), tag).alias(f"t_{name}") for name, tag in BOOK_FIELDS])


def cast_price(text: Column) -> Column:
    """DECIMAL(10,2), halves rounded away from zero; NULL when not a plain decimal that fits."""
    return F.when(text.rlike(_MONEY), text.try_cast("decimal(10,2)"))


def cast_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def typed_books(texts: DataFrame) -> DataFrame:
    """Typed book columns plus the first rejection ``reason`` (NULL when accepted)."""
    price, date = cast_price(F.col("t_price")), cast_date(F.col("t_publish_date"))
    too_long = None
    for c, n in LIMITS.items():
        cond = F.length(F.col(f"t_{c}")) > n
        too_long = cond if too_long is None else (too_long | cond)
    reason = (
        F.when(F.col("t_book_id").isNull(), "null_key")
        .when(F.length("t_book_id") > 20, "key_too_long")
        .when(F.coalesce(too_long, F.lit(False)), "too_long")
        .when(F.col("t_price").isNotNull() & price.isNull(), "bad_price")
        .when(F.col("t_publish_date").isNotNull() & date.isNull(), "bad_date")
    )
    return texts.select(
        "*",
        F.col("t_book_id").alias("book_id"),
        F.col("t_author").alias("author"),
        F.col("t_title").alias("title"),
        F.col("t_genre").alias("genre"),
        price.alias("price"),
        date.alias("publish_date"),
        F.col("t_description").alias("description"),
        reason.alias("reason"),
    )


BOOK_COLUMNS = [name for name, _ in BOOK_FIELDS]


def shredded(stage: Stage, current: bool = True) -> DataFrame:
    """All candidates of the qualifying documents, typed, with their rejection reason."""
    return typed_books(candidate_texts(candidates(documents(stage, current))))


def append_trees(wh: Warehouse, p: DataFrame) -> None:
    """Append one tree per qualifying document to stg_books; report the rest.

    A document too large for one tree has several, each with the next of the root's children.
    """
    wh.ensure(CATALOG_TARGET, TREES_DDL)
    wh.insert(CATALOG_TARGET, p.where(F.col("tree").isNotNull()).select("path", "tree"))
    wh.ensure("load_skipped", SKIPPED_DDL)
    wh.insert("load_skipped", p.where(F.col("tree").isNull()).select("path", "file_id", "error"))


def load_xml(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the current catalog files into stg_books as ordered element trees."""
    wh = warehouse or Warehouse.open(spark)
    wh.replace(CATALOG_TARGET, TREES_DDL)
    append_trees(wh, parsed(Stage.open(spark, data_dir)))
    return wh.table(CATALOG_TARGET)


def books_shred(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load stg_books, then shred each root child into a constrained books table.

    Rejected candidates go to book_rejects with their reason; repeated
    book_ids (the declared key is not enforced) go to book_duplicate_ids.
    """
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    docs = parsed(stage)
    wh.replace(CATALOG_TARGET, TREES_DDL)
    append_trees(wh, docs)
    cands = typed_books(candidate_texts(candidates(docs.where(F.col("tree").isNotNull()))))
    staged = wh.create_as(f"_books_{uuid.uuid4().hex[:12]}", cands.select("path", "child_index", *BOOK_COLUMNS, "reason"))
    wh.replace("books", BOOKS_DDL, {"primary_key": "book_id", "enforced": "false"})
    wh.insert("books", staged.where(F.col("reason").isNull()).select(*BOOK_COLUMNS))
    wh.replace("book_rejects", REJECT_DDL)
    wh.insert("book_rejects", staged.where(F.col("reason").isNotNull()).select("path", "child_index", "book_id", "reason"))
    wh.replace("book_duplicate_ids", "book_id STRING, copies BIGINT")
    wh.insert("book_duplicate_ids", duplicate_keys(wh.table("books"), "book_id"))
    return wh.table("books")


def accepted(stage: Stage) -> DataFrame:
    return shredded(stage).where(F.col("reason").isNull())


def book_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates the books table's constraints or casts reject, with the first reason."""
    s = shredded(Stage.open(spark, data_dir)).where(F.col("reason").isNotNull())
    return s.select("path", F.col("child_index").cast("int"), "book_id", "reason")


def book_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """book_ids held by two or more accepted books."""
    return duplicate_keys(accepted(Stage.open(spark, data_dir)), "book_id")


def genre_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: accepted books, priced books, and price range and mean."""
    b = accepted(Stage.open(spark, data_dir))
    return b.groupBy("genre").agg(
        F.count(F.lit(1)).alias("books"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def books_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the accepted books of every catalog version into one row per book_id, latest winning.

    The table keeps where each row came from, so merging a version again changes nothing.
    """
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    s = shredded(stage, current=False).where(F.col("reason").isNull())
    order = ["landed_at", "file_id", "child_index"]
    existing = wh.ensure("books_merged", f"{BOOKS_DDL}, landed_at TIMESTAMP_NTZ, file_id BIGINT, child_index INT")
    merged = merge_latest(existing, s, "book_id", order, BOOK_COLUMNS[1:])
    return wh.reload("books_merged", merged.select(*BOOK_COLUMNS, *order)).select(*BOOK_COLUMNS)


def book_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose price text changed between consecutive qualifying versions of a catalog path."""
    stage = Stage.open(spark, data_dir)
    docs = documents(stage, current=False)
    pairs = consecutive_pairs(docs.select("file_id", "path", "landed_at"), "path", ["landed_at", "file_id"])
    texts = candidate_texts(candidates(docs)).where(F.col("t_book_id").isNotNull())
    first = latest_per_key(
        texts.select("file_id", "t_book_id", (-F.col("child_index")).alias("neg_index"), "t_price")
        .withColumn("k", F.struct("file_id", "t_book_id")),
        "k",
        ["neg_index"],
        ["t_price"],
    ).select(F.col("k.file_id").alias("file_id"), F.col("k.t_book_id").alias("book_id"), "t_price")
    old = first.withColumnRenamed("file_id", "from_file_id").withColumnRenamed("t_price", "old_text")
    new = first.withColumnRenamed("file_id", "to_file_id").withColumnRenamed("t_price", "new_text")
    joined = pairs.join(old, "from_file_id").join(new, ["to_file_id", "book_id"])
    return joined.where(~F.col("old_text").eqNullSafe(F.col("new_text"))).select(
        "path",
        "book_id",
        cast_price(F.col("old_text")).alias("old_price"),
        cast_price(F.col("new_text")).alias("new_price"),
        F.col("landed_at").alias("changed_at"),
    )


def _authors(stage: Stage) -> DataFrame:
    c = candidates(documents(stage))
    return c.select("path", X.child_text(F.col("child"), "author").alias("author"))


def author_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root children per author, most frequent first; NULL is a group."""
    a = _authors(Stage.open(spark, data_dir))
    return (
        a.groupBy("author")
        .agg(F.count(F.lit(1)).alias("total_books"))
        .orderBy(F.col("total_books").desc(), F.col("author").asc_nulls_last())
    )


def author_frequency_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per author ignoring case and stray spaces, with the number of spellings."""
    a = _authors(Stage.open(spark, data_dir)).where(F.col("author").isNotNull())
    key = F.lower(F.regexp_replace(F.regexp_replace("author", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    per = a.groupBy(key.alias("author_key"), "author").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("author_key")
        .agg(F.sum("n").alias("total_books"), F.count(F.lit(1)).alias("spellings"))
        .orderBy(F.col("total_books").desc(), F.col("author_key").asc())
    )


def approx_top_authors(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Authors holding at least ``share`` of all root children, found with a frequent-items sketch."""
    a = _authors(Stage.open(spark, data_dir)).where(F.col("author").isNotNull())
    return heavy_hitters(a.select("author"), "author", share).select("author", F.col("total").alias("total_books"))


def root_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the root's tag and its number of child elements."""
    d = documents(Stage.open(spark, data_dir))
    return d.groupBy("path").agg(F.first(X.tag(F.col("tree"))).alias("root_tag"), F.sum(F.size(X.children(F.col("tree")))).cast("int").alias("children"))


def nth_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and second book children of each root: id text and child tags."""
    d = documents(Stage.open(spark, data_dir))
    books = F.filter(X.children(F.col("tree")), lambda e: X.tag(e) == "book")
    # The first two of each tree; a document has one tree, or a few if it is large.
    firsts = d.select("path", "earlier", F.posexplode(F.slice(books, 1, 2)).alias("at", "b"))
    order = Window.partitionBy("path").orderBy("earlier", "at")
    rows = firsts.withColumn("n", F.row_number().over(order) - 1).where("n < 2")
    return rows.select(
        "path",
        F.col("n").cast("int"),
        X.child_text(F.col("b"), "id").alias("book_id"),
        F.transform(X.children(F.col("b")), lambda e: X.tag(e)).alias("child_tags"),
    )


def positional_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each root's third child and that child's first child, by position among child elements."""
    at = 2 - F.col("earlier")
    d = documents(Stage.open(spark, data_dir)).where((at >= 0) & (at < F.size(X.children(F.col("tree")))))
    third = X.nth_child(F.col("tree"), at)
    first = X.nth_child(third, 0)
    return d.select(
        "path", X.tag(third).alias("child_tag"), X.tag(first).alias("first_tag"), X.text(first).alias("first_text")
    )


def catalog_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current catalog file: parsed or not, book children and other children."""
    p = parsed(Stage.open(spark, data_dir))
    kids = X.children(F.col("tree"))
    books = F.size(F.filter(kids, lambda e: X.tag(e) == "book"))
    ok = F.col("tree").isNotNull()
    return p.groupBy("path").agg(
        F.bool_and(ok).alias("parsed"),
        F.sum(F.when(ok, books).otherwise(0)).cast("int").alias("books"),
        F.sum(F.when(ok, F.size(kids) - books).otherwise(0)).cast("int").alias("others"),
    )


def rowtag_shred(spark: SparkSession, data_dir: str, row_tag: str = "book") -> DataFrame:
    """One row per root child tagged ``row_tag``; other siblings and childless roots give nothing.

    Casts give NULL when they fail; no length or key rule applies.
    """
    d = documents(Stage.open(spark, data_dir))
    rows = d.select("path", F.explode(F.filter(X.children(F.col("tree")), lambda e: X.tag(e) == row_tag)).alias("child"))
    t = candidate_texts(rows)
    return t.select(
        "path",
        F.col("t_book_id").alias("book_id"),
        F.col("t_author").alias("author"),
        F.col("t_title").alias("title"),
        F.col("t_genre").alias("genre"),
        cast_price(F.col("t_price")).alias("price"),
        cast_date(F.col("t_publish_date")).alias("publish_date"),
        F.col("t_description").alias("description"),
    )


def tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element path (tags from the root joined by '/'): elements, documents, with attributes.

    The trees are walked level by level until a level has no elements.
    """
    d = documents(Stage.open(spark, data_dir))
    level = d.select("path", X.tag(F.col("tree")).alias("tag_path"), F.col("tree").alias("e"), "earlier")
    found = None
    while True:
        counted = level if found is not None else level.where("earlier = 0")  # a root of several trees is one element
        part = counted.select("path", "tag_path", (X.attribute_count(F.col("e")) > 0).alias("attr"))
        found = part if found is None else found.unionByName(part)
        level = (
            level.select("path", "tag_path", F.explode(X.children(F.col("e"))).alias("c"))
            .select("path", F.concat_ws("/", "tag_path", X.tag(F.col("c"))).alias("tag_path"), F.col("c").alias("e"))
            .checkpoint()
        )
        if level.isEmpty():
            break
    return found.groupBy("tag_path").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct("path").alias("documents"),
        F.count(F.when(F.col("attr"), 1)).alias("with_attributes"),
    )
