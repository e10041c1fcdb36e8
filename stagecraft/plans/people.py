"""People JSON jobs: raw variant loads, the pets tables and document diagnostics.

Raw rows are the persons of the current people files: each body parsed as
one JSON value, a root array giving one row per element.  Every field is read
from the variant with native expressions; only typed extraction casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import variant as V
from ..operators.components import components
from ..sources import canonical
from ..sources import json as J
from ..sources.stage import PEOPLE, PEOPLE_TARGET, Stage
from ..warehouse import LEDGER, LOAD_FAILED, LOADED, Warehouse

PETS = "pets_data"
SKIPPED = "load_skipped"
SKIPPED_DDL = "path STRING, file_id BIGINT, reason STRING"
PETS_COLUMNS = ["name", "gender", "dob", "pets", "house_no", "city", "state", "work_phone", "mobile_phone"]


def parsed_files(stage: Stage, versions: DataFrame | None = None) -> DataFrame:
    """Current people files with ``value`` and ``layout``."""
    v = stage.current(PEOPLE) if versions is None else versions
    return J.parse_bodies(v.select("file_id", "path").join(stage.json_files, "file_id"))


def raw_rows(stage: Stage) -> DataFrame:
    """One row per person: path, file_id, position, raw."""
    return J.raw_rows(parsed_files(stage))


def skipped(parsed: DataFrame) -> DataFrame:
    """Files that give no value: empty, truncated, several values and the like."""
    return parsed.where(F.col("value").isNull() & F.col("parts").isNull()).select(
        "path", "file_id", F.concat(F.lit("not one JSON value: "), F.col("layout")).alias("reason")
    )


def person_columns(raw: Column, pets: Column) -> list[Column]:
    """The nine pets_data columns of a person, with ``pets`` supplied by the caller."""
    return [
        V.as_text(V.get(raw, "Name")).alias("name"),
        V.as_text(V.get(raw, "Gender")).alias("gender"),
        V.as_date(V.get(raw, "DOB")).alias("dob"),
        pets.alias("pets"),
        V.as_text(V.get(raw, "Address", "House Number")).alias("house_no"),
        V.as_text(V.get(raw, "Address", "City")).alias("city"),
        V.as_text(V.get(raw, "Address", "State")).alias("state"),
        V.as_whole_number(V.get(raw, "Phone", "Work")).alias("work_phone"),
        V.as_whole_number(V.get(raw, "Phone", "Mobile")).alias("mobile_phone"),
    ]


def slot_rows(raw_df: DataFrame, raw: str = "raw_file") -> DataFrame:
    """Pets slots 0 and 1 always, slot 2 only when it holds a pet."""
    slots = F.array(*[V.as_text(V.get(F.col(raw), "Pets", i)) for i in range(3)])
    exploded = raw_df.select("*", F.posexplode(slots).alias("_slot", "_pet"))
    kept = exploded.where((F.col("_slot") < 2) | F.col("_pet").isNotNull())
    return kept.select(*person_columns(F.col(raw), F.col("_pet")))


def flat_rows(raw_df: DataFrame, raw: str = "raw_file") -> DataFrame:
    """One row per element of each person's Pets array, whatever its length."""
    exploded = raw_df.select("*", F.explode(V.as_array(V.get(F.col(raw), "Pets"))).alias("_pet"))
    return exploded.select(*person_columns(F.col(raw), V.as_text(F.col("_pet"))))


def append_raw(wh: Warehouse, parsed: DataFrame, table: str = PEOPLE_TARGET) -> None:
    """Append the persons of parsed files to the raw table, and report the files that give no value."""
    wh.insert(table, J.raw_rows(parsed).select("raw"))
    wh.ensure(SKIPPED, SKIPPED_DDL)
    wh.insert(SKIPPED, skipped(parsed))


def load_raw(wh: Warehouse, stage: Stage, table: str = PEOPLE_TARGET) -> DataFrame:
    """Replace the raw table (one variant column) with the persons of the current files."""
    wh.replace(table, "raw_file VARIANT")
    append_raw(wh, parsed_files(stage), table)
    return wh.table(table)


def pets_unpivot(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the raw people table, then create pets_data from three fixed pet slots."""
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    raw = load_raw(wh, stage)
    return wh.create_as(PETS, slot_rows(raw))


def pets_flatten_reload(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Empty pets_data and reload it with one row per Pets element, inserted by position."""
    wh = warehouse or Warehouse.open(spark)
    if not wh.exists(PETS):
        pets_unpivot(spark, data_dir, wh)
    return wh.reload(PETS, flat_rows(wh.table(PEOPLE_TARGET)))


def pets_incremental(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the persons of new or changed people files to the raw table; skip files whose identical body it has loaded.

    Returns each current file's action (skipped, loaded or failed) and the persons
    appended.  Loaded and failed files are recorded in the ledger, so a rerun
    appends nothing.  What a run appended before it stopped midway is taken back first.
    """
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    wh.undo_stopped_load()
    if not wh.exists(LEDGER):
        wh.seed_ledger(stage.load_history)
    wh.ensure(PEOPLE_TARGET, "raw_file VARIANT")
    digests = stage.json_files.select("file_id", F.sha2("body", 256).alias("digest"))
    loaded = wh.table(LEDGER).where((F.col("target") == PEOPLE_TARGET) & (F.col("status") == LOADED)).select("file_id")
    known = stage.versions(PEOPLE).select("file_id", "path").join(digests, "file_id").join(loaded, "file_id", "left_semi")
    current = stage.current(PEOPLE).select("file_id", "path").join(digests, "file_id")
    # Fixed before the ledger changes.
    skip = current.join(known.select("path", "digest"), ["path", "digest"], "left_semi").select("file_id").checkpoint()
    parsed = parsed_files(stage, current.join(skip, "file_id", "left_anti"))
    failed = F.col("layout") == J.INVALID
    persons = J.persons_in(F.col("layout"), F.col("value"), F.col("parts"))
    done = parsed.select("file_id", "path", F.when(failed, "failed").otherwise("loaded").alias("action"), persons.alias("persons")).checkpoint()
    status = F.when(F.col("action") == "failed", LOAD_FAILED).otherwise(LOADED)
    wh.ensure(SKIPPED, SKIPPED_DDL)
    with wh.load_together(PEOPLE_TARGET, SKIPPED, LEDGER):
        append_raw(wh, parsed)
        wh.record_loads(done.select(F.lit(PEOPLE_TARGET).alias("target"), "file_id", "path", status.alias("status"), F.when(F.col("action") == "failed", "not one JSON value").alias("error")))
    skipped_files = current.join(skip, "file_id", "left_semi").select("path", "file_id", F.lit("skipped").alias("action"), F.lit(0).cast("long").alias("persons"))
    return skipped_files.unionByName(done)


def load_json(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load each current people file as one variant value, an outer array kept whole."""
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    parsed = parsed_files(stage)
    wh.replace("people_files_raw", "path STRING, raw_file VARIANT")
    wh.insert("people_files_raw", parsed.where(F.col("value").isNotNull()).select("path", "value"))
    wh.replace(SKIPPED, SKIPPED_DDL)
    wh.insert(SKIPPED, skipped(parsed))
    too_large = parsed.where(F.col("parts").isNotNull()).select("path", "file_id", F.lit("larger than one variant can hold").alias("reason"))
    wh.insert(SKIPPED, too_large)
    return wh.table("people_files_raw")


def load_named_files(
    spark: SparkSession, data_dir: str, names: list[str] | DataFrame | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load only the named people files, by exact name; fail if any is not on the stage.

    Without ``names``, every current path holding a space is named.  Returns
    one row per named path: path, file_id of its current version, persons added.
    """
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    current = stage.current(PEOPLE)
    if names is None:
        chosen = current.where(F.col("path").contains(" ")).select("path")
    elif isinstance(names, DataFrame):
        chosen = names.select("path")
    else:
        chosen = spark.createDataFrame([(n,) for n in names], "path string")
    missing = chosen.join(current, "path", "left_anti").limit(1).collect()
    if missing:
        raise FileNotFoundError(f"named file not on the stage: {missing[0]['path']!r}; nothing loaded")
    versions = current.join(chosen.distinct(), "path", "left_semi")
    parsed = parsed_files(stage, versions)
    wh.ensure(PEOPLE_TARGET, "raw_file VARIANT")
    wh.insert(PEOPLE_TARGET, J.raw_rows(parsed).select("raw"))
    return parsed.select("path", "file_id", J.persons_in(F.col("layout"), F.col("value"), F.col("parts")).alias("persons"))


def file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each current people file parses and how many persons it yields."""
    p = parsed_files(Stage.open(spark, data_dir))
    return p.select("path", "file_id", "layout", J.persons_in(F.col("layout"), F.col("value"), F.col("parts")).alias("persons"))


def pets_array_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw person: Name and the size of the Pets array (NULL when not an array)."""
    r = raw_rows(Stage.open(spark, data_dir))
    return r.select(
        V.as_text(V.get(F.col("raw"), "Name")).alias("name"),
        V.array_size(V.get(F.col("raw"), "Pets")).cast("int").alias("pets_ar_size"),
    )


def longest_pets_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest Pets array over all raw persons."""
    return pets_array_size(spark, data_dir).agg(F.max("pets_ar_size").cast("int").alias("pets_ar_size"))


def people_by_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw persons per address state and city."""
    r = raw_rows(Stage.open(spark, data_dir))
    return (
        r.select(
            V.as_text(V.get(F.col("raw"), "Address", "State")).alias("state"),
            V.as_text(V.get(F.col("raw"), "Address", "City")).alias("city"),
        )
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def pet_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pet rows per pet name in the flattened pets table, most common first."""
    r = raw_rows(Stage.open(spark, data_dir))
    pets = flat_rows(r, "raw").where(F.col("pets").isNotNull())
    return (
        pets.groupBy(F.col("pets").alias("pet"))
        .agg(F.count(F.lit(1)).alias("owners"))
        .orderBy(F.col("owners").desc(), F.col("pet").asc())
    )


def pets_lost_by_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons for whom the three-slot unpivot and the full flatten give different row counts."""
    r = raw_rows(Stage.open(spark, data_dir))
    raw = F.col("raw")
    slot = (F.lit(2) + F.when(V.as_text(V.get(raw, "Pets", 2)).isNotNull(), 1).otherwise(0)).cast("int")
    flat = F.coalesce(V.array_size(V.get(raw, "Pets")), F.lit(0)).cast("int")
    return r.select(
        "path",
        F.col("position").cast("int"),
        V.as_text(V.get(raw, "Name")).alias("name"),
        slot.alias("slot_rows"),
        flat.alias("flat_rows"),
    ).where(F.col("slot_rows") != F.col("flat_rows"))


def people_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, non-null DOB, Work and Mobile values that do not cast to their column's type."""
    r = raw_rows(Stage.open(spark, data_dir))
    raw = F.col("raw")
    checks = [
        ("DOB", V.get(raw, "DOB"), V.as_date),
        ("Work", V.get(raw, "Phone", "Work"), V.as_whole_number),
        ("Mobile", V.get(raw, "Phone", "Mobile"), V.as_whole_number),
    ]
    fails = F.array(
        *[
            F.when(v.isNotNull() & ~F.is_variant_null(v) & cast(v).isNull(), F.struct(F.lit(name).alias("field"), V.as_text(v).alias("value")))
            for name, v, cast in checks
        ]
    )
    return (
        r.select("path", F.col("position").cast("int"), F.explode(fails).alias("f"))
        .where(F.col("f").isNotNull())
        .select("path", "position", "f.field", "f.value")
    )


def canonical_json(v: Column) -> Column:
    """Text that is equal for equal values: keys sorted, numbers by value."""
    return F.pandas_udf(canonical.canonical_series, "string")(F.to_json(v))


def person_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person values that occur more than once among the raw rows."""
    r = raw_rows(Stage.open(spark, data_dir)).withColumn("canon", canonical_json(F.col("raw")))
    per_path = r.groupBy("canon", "path").agg(
        F.count(F.lit(1)).alias("n"), F.first(V.as_text(V.get(F.col("raw"), "Name"))).alias("name")
    )
    return (
        per_path.groupBy("canon")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"), F.first("name").alias("name"))
        .where(F.col("copies") >= 2)
        .select("name", "copies", "files")
    )


def key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key path of the raw person objects: documents holding it and its JSON types.

    Objects are descended level by level until no level holds an object;
    arrays are not descended.
    """
    r = raw_rows(Stage.open(spark, data_dir)).select(
        F.concat_ws("#", "path", F.col("position").cast("string")).alias("doc"), "raw"
    ).checkpoint()
    level = r.select("doc", F.lit(None).cast("string").alias("prefix"), F.col("raw").alias("obj")).where(
        V.as_object(F.col("raw")).isNotNull()
    )
    found = None
    while True:
        entries = level.select("doc", "prefix", F.explode(V.as_object(F.col("obj"))).alias("k", "v")).select(
            "doc",
            F.when(F.col("prefix").isNull(), F.col("k")).otherwise(F.concat_ws(".", "prefix", "k")).alias("key_path"),
            "v",
        ).checkpoint()
        part = entries.select("doc", "key_path", V.json_type(F.col("v")).alias("t"))
        found = part if found is None else found.unionByName(part)
        level = entries.where(V.as_object(F.col("v")).isNotNull()).select(
            "doc", F.col("key_path").alias("prefix"), F.col("v").alias("obj")
        )
        if level.isEmpty():
            break
    return found.groupBy("key_path").agg(
        F.count_distinct("doc").alias("documents"), F.sort_array(F.collect_set("t")).alias("types")
    )


def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households: persons connected through a shared phone number or an identical address."""
    r = raw_rows(Stage.open(spark, data_dir))
    raw = F.col("raw")
    work = V.as_whole_number(V.get(raw, "Phone", "Work"))
    mobile = V.as_whole_number(V.get(raw, "Phone", "Mobile"))
    house = V.as_text(V.get(raw, "Address", "House Number"))
    city = V.as_text(V.get(raw, "Address", "City"))
    state = V.as_text(V.get(raw, "Address", "State"))
    address = F.when(
        house.isNotNull() & city.isNotNull() & state.isNotNull(),
        F.to_json(F.array(F.lit("addr"), house, city, state)),
    )
    keys = F.array(
        F.when(work.isNotNull(), F.concat(F.lit("tel:"), work.cast("string"))),
        F.when(mobile.isNotNull(), F.concat(F.lit("tel:"), mobile.cast("string"))),
        address,
    )
    person = F.struct(F.col("path"), F.col("position"))
    links = r.select(person.alias("person"), F.explode(keys).alias("key")).withColumn("label", F.col("person"))
    comp = components(links, "person", "key", "label")
    return comp.select(
        F.col("person.path").alias("path"),
        F.col("person.position").cast("int").alias("position"),
        F.concat(F.col("comp.path"), F.lit("#"), F.col("comp.position").cast("string")).alias("household"),
    )
