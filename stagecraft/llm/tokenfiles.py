"""Token files with random access, as directly addressable codes.

An id is cut into chunks of 8 bits, lowest first. Level k holds the k-th chunk
of every id that has one, a bitmap that says which of them go on at the next
level, and a rank directory: how many bits are set before every 512th. So the
place of any token's next chunk is one rank away, and any token or range of
tokens is read without decoding what stands before it.

A file is a Parquet table of segments in the order of document ids; each holds
the codes of some whole documents and their directory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.warehouse import shared_root

from .tokenizer import Encoder, tokenizer_json
from .words import blocks, text_buffer

RANK_BITS = 512
LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"


def packed(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels = []
    while len(ids):
        more = ids > 0xFF
        padded = np.zeros(-(-len(ids) // RANK_BITS) * RANK_BITS, bool)
        padded[: len(ids)] = more
        counts = padded.reshape(-1, RANK_BITS).sum(axis=1)
        levels.append({"chunks": (ids & 0xFF).astype(np.uint8).tobytes(), "more": np.packbits(padded).tobytes(), "ranks": (np.cumsum(counts) - counts).astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def unpacked(levels: list[dict[str, bytes]], start: int, stop: int) -> np.ndarray:
    """The ids at places from `start` to before `stop`."""
    out = np.zeros(stop - start, np.int64)
    live = np.arange(stop - start)
    for k, level in enumerate(levels):
        if start >= stop:
            break
        block = start // RANK_BITS
        bits = np.unpackbits(np.frombuffer(level["more"], np.uint8, -(-stop // 8) - block * RANK_BITS // 8, block * RANK_BITS // 8)).view(bool)
        skip = start - block * RANK_BITS
        out[live] |= np.frombuffer(level["chunks"], np.uint8, stop - start, start).astype(np.int64) << 8 * k
        more = bits[skip : skip + stop - start]
        start = int(np.frombuffer(level["ranks"], "<u4")[block]) + int(bits[:skip].sum())
        live = live[more]
        stop = start + len(live)
    return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append `end_id`, and write the ids to `path` in ascending order of document ids.

    A null text is empty: it has the end id alone. Null ids come first; documents
    that share an id follow each other in the order of their texts.
    """
    source = tokenizer_json(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.select(F.col(id).alias("id")).dtypes[0][1]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, number = Encoder(source), 0, 0
        for block in blocks(batches, "text"):
            ids, at = encoder.ids(*text_buffer(block.column("text")))
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            row = {"part": [block.column("part")[0].as_py()], "segment": [number], "start": [start], "bounds": [at], "levels": [packed(ids)]}
            types = {"part": pa.int32(), "segment": pa.int32(), "start": pa.int64(), "bounds": pa.list_(pa.int64()), "levels": pa.list_(pa.struct([(x, pa.binary()) for x in ("chunks", "more", "ranks")]))}
            own = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), pa.concat_arrays([block.column("id")]))
            yield pa.RecordBatch.from_arrays([own, *(pa.array(v, types[k]) for k, v in row.items())], ["ids", *row])
            start, number = start + len(ids), number + 1

    schema = f"ids array<{kind}>, part int, segment int, start bigint, bounds array<bigint>, levels array<{LEVEL}>"
    rows.withColumn("part", F.spark_partition_id()).mapInArrow(encode, schema).write.parquet(path)


def segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of token files; `start` counts the ids of all documents before."""
    table = spark.read.parquet(path)
    # One row for each part that was written, so a window without partitions is small.
    sizes = table.groupBy("part").agg(F.sum(F.element_at("bounds", -1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return table.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_tokens(spark: SparkSession, path: str, summarise: bool = False) -> DataFrame:
    """Every document of token files: id, start, n_tokens, and its ids, or with `summarise` only their CRC-32."""
    table = segments(spark, path)
    kind = dict(table.dtypes)["ids"][6:-1]
    value, field = ("ids_crc32 bigint", pa.int64()) if summarise else ("tokens array<int>", pa.list_(pa.int32()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, at, levels = (batch.column(x)[k].as_py() for x in ("start", "bounds", "levels"))
                ids = unpacked(levels, 0, at[-1]).astype("<u4")
                own = [ids[a:b] for a, b in zip(at, at[1:])]
                values = [zlib.crc32(x.tobytes()) for x in own] if summarise else [x.astype(np.int32) for x in own]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[k].values, pa.array([start + a for a in at[:-1]], pa.int64()), pa.array(np.diff(at), pa.int64()), pa.array(values, field)], ["id", "start", "n_tokens", value.split()[0]])

    return table.select("ids", "start", "bounds", "levels").mapInArrow(decode, f"id {kind}, start bigint, n_tokens bigint, {value}")


def tokens_at(spark: SparkSession, path: str, wanted: DataFrame, id: str = "doc_id", place: str = "place") -> DataFrame:
    """The token at a place (from 0) of a document, for each row of `wanted`; null where the document has none there."""
    table = segments(spark, path).select("part", "segment", "ids", "bounds", "levels")
    where = table.select("part", "segment", F.posexplode("ids").alias("k", id), "bounds").select("part", "segment", id, F.element_at("bounds", F.col("k") + 1).alias("first"), F.element_at("bounds", F.col("k") + 2).alias("end"))
    asked = wanted.select(id, place).distinct().join(where, id).withColumn("at", F.col("first") + F.col(place)).where(f"`{place}` >= 0 and at < end")
    kinds = dict(asked.dtypes)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [int(unpacked(levels.as_py(), at, at + 1)[0]) for levels, at in zip(batch.column("levels"), batch.column("at").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(id), batch.column(place), pa.array(ids, pa.int32())], [id, place, "token"])

    found = asked.join(table.select("part", "segment", "levels"), ["part", "segment"]).select(id, place, "at", "levels").mapInArrow(look, f"`{id}` {kinds[id]}, `{place}` {kinds[place]}, token int")
    return wanted.join(found, [id, place], "left")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, size and checksum."""
    path = f"{shared_root(spark)}/tokens-{spark.sparkContext.applicationId}-{spark.sql('select uuid()').first()[0]}"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_tokens(spark, path, summarise=True).withColumnRenamed("id", "doc_id")
