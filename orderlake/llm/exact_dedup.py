"""Incremental exact deduplication of a text corpus.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch's new digests
are stored in an immutable :class:`Snapshot`: exact buckets, each with a binary fuse filter. A later
batch is first grouped by digest. Its distinct digests are then probed against the filters, only the
positives are joined to the buckets, and every match is verified byte for byte.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    conv,
    explode,
    expr,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from orderlake.llm.arrays import python_values
from orderlake.llm.frames import (
    KeyedRows,
    join_counted,
    join_few,
    join_shared,
    stored,
    stored_step,
)
from orderlake.llm.fuse_filter import FuseFilter, build_filter
from orderlake.llm.words import WHITE_SPACE
from orderlake.operators.joins import lookup_join
from orderlake.session import checkpoint_to_storage, get_shuffle_partitions

KEYS_PER_FILTER = 500_000

_FILTER_SCHEMA = (
    "bucket long, buckets long, seed long, segment_length long, fingerprints binary"
)


@dataclass(frozen=True)
class Snapshot:
    """Digest index: one ``(digest, key)`` entry per distinct text, and one filter per bucket."""

    entries: DataFrame
    filters: DataFrame

    @classmethod
    def seal(cls, entries: DataFrame) -> "Snapshot":
        """Create a snapshot from materialized entries, building a fuse filter for each bucket."""
        entries, spark = entries.select("digest", "key"), entries.sparkSession
        buckets = max(
            math.ceil(entries.count() / KEYS_PER_FILTER), get_shuffle_partitions(spark)
        )

        def build_bucket_filter(group_key: tuple, rows: pa.Table) -> pa.Table:
            metadata = {"bucket": group_key[0].as_py(), "buckets": buckets}
            return pa.Table.from_pylist(
                [metadata | build_filter(rows["probe"].to_numpy())._asdict()]
            )

        probes = entries.select(_bucket(buckets), _digest_part(0).alias("probe"))
        return cls(
            entries,
            checkpoint_to_storage(
                probes.groupBy("bucket").applyInArrow(
                    build_bucket_filter, _FILTER_SCHEMA
                )
            ),
        )

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Return the digests that pass the fuse filters, given ``count`` distinct digests.

        Buckets are split into slices to bound the digests per task, and each bucket's filter is
        replicated to all of its slices.
        """
        buckets = self.filters.agg(F.max("buckets")).first()[0] or 1
        num_slices = max(math.ceil(count / buckets / KEYS_PER_FILTER), 1)

        def probe_filter(rows: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(rows) or not len(filters):
                return rows.select(["digest"]).slice(0, 0)
            fuse_filter = FuseFilter(
                **filters.select(FuseFilter._fields).to_pylist()[0]
            )
            return rows.select(["digest"]).filter(
                fuse_filter.may_contain(rows["probe"].to_numpy())
            )

        probes = digests.select(
            "digest",
            _digest_part(0).alias("probe"),
            _bucket(buckets),
            (_digest_part(2) % num_slices).alias("slice"),
        ).groupBy("bucket", "slice")
        slice_ids = explode(sequence(lit(0).cast("long"), lit(num_slices - 1)))
        filters = self.filters.withColumn("slice", slice_ids).groupBy("bucket", "slice")
        return probes.cogroup(filters).applyInArrow(probe_filter, "digest string")

    def find(self, digests: DataFrame, count: int) -> DataFrame:
        """Return the entries that match any of the ``count`` distinct digests."""
        return self.entries.join(self.screen(digests, count), "digest", "semi")


def find_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Add ``keep_id, group_size, kept`` and ``text_sha256`` to ``(doc_id, text)``.

    The corpus is processed in ``num_batches`` batches, each checked against snapshots of the
    previous ones; the batch count does not affect the result. The canonical document of a duplicate
    group has the most code points, with ties broken by smallest id. Null, empty and blank texts
    are duplicates of each other. If a row is repeated, only one copy can be marked ``kept``.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    corpus = KeyedRows(docs)
    texts = corpus.texts()
    digests = stored(_digests(texts))
    canonical_docs = _choose_keepers(digests, texts, num_batches)
    keep_id = coalesce("keep_id", "key")
    # Not materialized, so this join and the join to `docs` share one shuffle of the digests by key.
    results = digests.join(canonical_docs.hint("shuffle_hash"), "key", "left").select(
        "key",
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (col("key") == keep_id).alias("kept"),
        col("digest").alias("text_sha256"),
    )
    return corpus.attach(corpus.with_ids(results, "keep_id"))


def deduplicate_batch(
    docs: DataFrame, snapshot_paths: Sequence[str], path: str
) -> DataFrame:
    """Deduplicate a batch against ``snapshot_paths`` and snapshot its new texts to ``path``.

    Adds ``keep_id`` and ``kept``. Snapshots are immutable, so the first text ingested is canonical;
    within a batch, the smallest id is. A saved snapshot includes its texts so that later matches
    can be verified byte for byte.
    """
    corpus = KeyedRows(docs)
    texts = corpus.texts(col("doc_id").cast("long"))
    digests = checkpoint_to_storage(_digests(texts))
    digest_groups = checkpoint_to_storage(_group(digests))
    existing = checkpoint_to_storage(
        _find_in_snapshots(digest_groups, texts, snapshot_paths)
    )

    snapshot = Snapshot.seal(
        checkpoint_to_storage(digest_groups.join(existing, "key", "anti"))
    )
    texts.join(snapshot.entries, "key", "semi").write.parquet(f"{path}/texts")
    snapshot.entries.write.parquet(f"{path}/entries")
    snapshot.filters.write.parquet(f"{path}/filters")

    matches = join_counted(
        digests, digest_groups.withColumnRenamed("key", "original"), "digest"
    )
    duplicate_groups = digests.select("key").join(
        _classes(digests, matches, texts), "key", "left"
    )
    duplicate_groups = duplicate_groups.withColumn(
        "original", coalesce("original", "key")
    )
    results = lookup_join(
        duplicate_groups,
        existing.withColumnRenamed("key", "original"),
        ["original"],
        "left",
    )
    results = results.withColumn("kept", expr("earlier IS NULL AND key = original"))
    keep_id = expr("IF(earlier IS NULL, original, earlier.doc_id) AS keep_id")
    return corpus.attach(
        corpus.with_ids(results, "original").select("key", keep_id, "kept")
    )


def _find_in_snapshots(
    digest_groups: DataFrame, texts: DataFrame, paths: Sequence[str]
) -> DataFrame:
    """Return ``(key, earlier)`` for groups whose text already exists in a saved snapshot."""
    spark = digest_groups.sparkSession
    count = digest_groups.count()
    existing = spark.createDataFrame([], "key long, earlier struct<doc_id: long>")
    for path in paths:
        entries, filters, snapshot_texts = (
            spark.read.parquet(f"{path}/{subdir}")
            for subdir in ("entries", "filters", "texts")
        )
        matches = (
            Snapshot(entries, filters)
            .find(digest_groups, count)
            .withColumnRenamed("key", "original")
        )
        pairs = checkpoint_to_storage(
            digest_groups.join(matches, "digest").select("key", "original")
        )
        bodies = _bodies(texts, pairs), _bodies(
            snapshot_texts, pairs.withColumn("key", col("original"))
        )
        snapshot_ids = snapshot_texts.select(
            col("key").alias("original"), struct("doc_id").alias("earlier")
        )
        existing = existing.union(
            _verify_byte_equality(*bodies).join(snapshot_ids, "original")[
                "key", "earlier"
            ]
        )
    return existing.groupBy("key").agg(F.min("earlier").alias("earlier"))


@stored_step
def _choose_keepers(
    digests: DataFrame, texts: DataFrame, num_batches: int
) -> DataFrame:
    """Return ``(key, keep_id, count)`` per group member. Omitted rows are unique and are kept."""
    duplicate_groups = _classes(
        digests, _find_digest_matches(digests, num_batches), texts
    )
    canonical_docs = duplicate_groups.groupBy("original").agg(
        min_by("key", struct(-col("code_points"), "key")).alias("keep_id"),
        F.count("*").alias("count"),
    )
    return join_counted(
        duplicate_groups, checkpoint_to_storage(canonical_docs), "original"
    ).select("key", "keep_id", "count")


def _find_digest_matches(digests: DataFrame, num_batches: int) -> DataFrame:
    """Return ``(key, original)`` for rows sharing a digest; the original is the first ingested."""
    snapshots, matches = [], []
    for batch_index in range(num_batches):
        batch = digests.filter(pmod(xxhash64("key"), lit(num_batches)) == batch_index)
        digest_groups = checkpoint_to_storage(_group(batch))
        duplicates = digest_groups.filter("count > 1").withColumnRenamed(
            "key", "original"
        )
        if snapshots:
            count = digest_groups.count()
            existing = checkpoint_to_storage(
                reduce(
                    DataFrame.union,
                    (snapshot.find(digest_groups, count) for snapshot in snapshots),
                )
            )
            duplicates = duplicates.join(existing, "digest", "full").select(
                "digest",
                coalesce("key", "original").alias("original"),
                coalesce("count", lit(1)).alias("count"),
            )
        if batch_index < num_batches - 1:
            new_entries = (
                checkpoint_to_storage(digest_groups.join(existing, "digest", "anti"))
                if snapshots
                else digest_groups
            )
            snapshots.append(Snapshot.seal(new_entries))
        matches.append(join_counted(batch, checkpoint_to_storage(duplicates), "digest"))
    return reduce(DataFrame.union, matches)


@stored_step
def _classes(digests: DataFrame, matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(key, code_points, original)`` for originals and their byte-verified duplicates."""
    pairs = checkpoint_to_storage(
        matches.select("key", "original").filter("key != original")
    )
    bodies = _bodies(texts, pairs.withColumn("key", explode(array("key", "original"))))
    copies = bodies.filter("key != original")
    originals = bodies.filter("key = original")
    members = _verify_byte_equality(copies, originals).union(
        originals.select("key", "original")
    )
    return digests.drop("digest").join(members.hint("shuffle_hash"), "key")


def _verify_byte_equality(copies: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``(key, original)`` for copies whose body equals that of their original."""
    expected = originals.select("original", col("body").alias("expected"))
    return join_shared(copies, expected, "original").filter("body = expected")[
        "key", "original"
    ]


@stored_step
def _bodies(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one ``(key, original, body)`` per key in ``pairs``. Assumes one original per key."""

    @arrow_udf("binary")
    def normalise_body(column: pa.Array) -> pa.Array:
        return pa.array(_normalise_texts(column), pa.binary())

    matched_texts = join_few(texts, pairs.dropDuplicates(["key"]))
    return matched_texts.select("key", "original", normalise_body("text").alias("body"))


def _digests(texts: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def compute_digest(column: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(body).hexdigest() for body in _normalise_texts(column)],
            pa.string(),
        )

    code_points = length("text").alias("code_points")
    return texts.select("key", compute_digest("text").alias("digest"), code_points)


def _normalise_texts(texts: pa.Array) -> Iterator[bytes]:
    raw_texts = python_values(texts.cast(pa.large_binary()))
    return (text.translate(None, WHITE_SPACE) for text in raw_texts)


def _group(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("count")
    )


def _digest_part(index: int) -> Column:
    """Extract a 60-bit slice of the digest. Different slices act as independent hashes."""
    return conv(substring("digest", 15 * index + 1, 15), 16, 10).cast("long")


def _bucket(buckets: int) -> Column:
    return (_digest_part(1) % buckets).alias("bucket")
