"""Exact deduplication using a Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, 2013).

Most documents have no duplicates, and proving that takes only a few bytes per document:

1. Each partition sorts short text fingerprints and sends every range, Golomb-coded, to the owner of that range.
2. Each owner replies with a bitmap marking the fingerprints it also received from another sender.
3. Only the flagged duplicate candidates are shuffled, and their texts are compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from termwise.llm.batches import run_slices, run_starts
from termwise.llm.frames import (
    broadcast_if_small,
    pack_row_struct,
    split_by_ids,
    stored,
    text_or_empty,
)
from termwise.llm.golomb import decode_set, encode_set
from termwise.session import get_shuffle_partitions

FINGERPRINTS_PER_TASK = 2_000_000
_ADDED_COLUMNS = ("keep_id", "group_size", "kept")
_ID_LIST_TYPE = pa.list_(pa.int64())
_MESSAGE_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "code": pa.binary(),
        "sent_ids": _ID_LIST_TYPE,
        "repeated_ids": _ID_LIST_TYPE,
    }
)
_REPLY_SCHEMA = pa.schema({"message": pa.int64(), "bitmap": pa.list_(pa.int8())})


def mark_exact_duplicates(
    docs: DataFrame, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row. Among duplicates, the largest ``doc_id`` is kept.

    ``false_suspect_rate`` is the false positive rate: the fraction of unique texts that may be shuffled unnecessarily.
    It never affects the result.

    Texts are compared without truncation or normalization, and null is treated as empty. Each group has exactly one
    kept row, even if rows are identical; all of them count towards ``group_size``. A null ``doc_id`` ranks below any
    other. Empty input returns an empty DataFrame.
    """
    unique_df, verified_df = _split_unique_and_candidates(
        docs.drop(*_ADDED_COLUMNS), false_suspect_rate
    )
    marked_unique_df = unique_df.select("*", "doc_id", lit(1).cast("long"), lit(True))
    return verified_df.select("row.*", *_ADDED_COLUMNS).union(marked_unique_df)


def drop_exact_duplicates(
    docs: DataFrame, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with the columns of ``docs``."""
    unique_df, verified_df = _split_unique_and_candidates(docs, false_suspect_rate)
    return verified_df.filter("kept").select("row.*").union(unique_df)


def _split_unique_and_candidates(
    docs: DataFrame, false_suspect_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Return the rows proven unique by fingerprint and the verified candidates. Null IDs are always candidates."""
    if not 0 < false_suspect_rate <= 1:
        raise ValueError("false_suspect_rate must be above 0 and at most 1.")
    candidates_df, unique_df = split_by_ids(
        docs.filter("doc_id IS NOT NULL"), _find_candidate_ids(docs, false_suspect_rate)
    )
    return unique_df, _verify_candidates(
        pack_row_struct(candidates_df.union(docs.filter("doc_id IS NULL")))
    )


def _find_candidate_ids(docs: DataFrame, false_suspect_rate: float) -> DataFrame:
    """Run the fingerprint exchange and return the IDs of all rows that share a fingerprint with another row."""
    num_docs = docs.count()
    num_senders = get_shuffle_partitions(docs.sparkSession)
    num_owners = max(num_senders, num_docs // FINGERPRINTS_PER_TASK)
    owned_range = min(int(num_docs / false_suspect_rate), 1 << 62) // num_owners + 1
    fingerprint = pmod(xxhash64(text_or_empty()), lit(num_owners * owned_range))
    outbox_df = stored(
        docs.select(col("doc_id").cast("long"), fingerprint.alias("fingerprint"))
        .coalesce(num_senders)
        .mapInArrow(
            partial(_emit_messages, owned_range=owned_range),
            "owner long, code binary, sent_ids array<long>, repeated_ids array<long>",
        )
        .withColumn("message", monotonically_increasing_id())
    )
    messages_df = outbox_df.select("owner", "message", "code")
    replies_df = messages_df.groupBy("owner").applyInArrow(
        _build_replies, "message long, bitmap array<tinyint>"
    )
    cross_sender_ids_df = outbox_df.join(replies_df, "message").selectExpr(
        "explode(filter(sent_ids, (id, at) -> getbit(bitmap[shiftright(at, 3)], at % 8) = 1)) AS suspect_id"
    )
    return cross_sender_ids_df.union(outbox_df.select(explode("repeated_ids")))


def _emit_messages(
    batches: Iterator[pa.RecordBatch], owned_range: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= FINGERPRINTS_PER_TASK:
            yield _build_messages(pa.Table.from_batches(buffer), owned_range)
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_messages(pa.Table.from_batches(buffer), owned_range)


def _build_messages(table: pa.Table, owned_range: int) -> pa.RecordBatch:
    """Build one message per owner. Fingerprints are deduplicated so that frequent texts do not overload an owner."""
    table = table.sort_by("fingerprint")
    ids = table["doc_id"].combine_chunks()
    fingerprints = table["fingerprint"].to_numpy()
    is_first = run_starts(fingerprints)
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    owners, offsets = np.divmod(fingerprints, owned_range)
    messages = [
        {
            "owner": owners[owner_slice.start],
            "code": encode_set(offsets[owner_slice][is_first[owner_slice]]),
            "sent_ids": ids[owner_slice].filter(is_first[owner_slice]).to_pylist(),
            "repeated_ids": ids[owner_slice]
            .filter(is_duplicate[owner_slice])
            .to_pylist(),
        }
        for owner_slice in run_slices(owners)
    ]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _build_replies(messages: pa.Table) -> pa.Table:
    """Build a bitmap for each message that has shared fingerprints, with one bit per fingerprint in the order sent."""
    fingerprint_sets = [decode_set(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(fingerprint_sets), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(
        sender_counts[inverse] > 1,
        np.cumsum([len(values) for values in fingerprint_sets])[:-1],
    )
    replies = [
        {
            "message": message_id,
            "bitmap": np.packbits(mask, bitorder="little").view(np.int8),
        }
        for message_id, mask in zip(messages["message"].to_pylist(), shared_masks)
        if mask.any()
    ]
    return pa.Table.from_pylist(replies, _REPLY_SCHEMA)


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by exact text bytes in two stages: within salted subgroups, then across subgroup leaders.

    Salting avoids skew: a large duplicate group is spread over all tasks, and only the top-ranked row of each subgroup
    (its leader) reaches the second stage. The salt includes the input partition ID, so this also works for duplicates
    with identical or null IDs.
    """
    text_bytes = text_or_empty("row.text").cast("binary")
    doc_id_desc = desc_nulls_last("row.doc_id")
    salt = pmod(
        xxhash64("row.doc_id", spark_partition_id()),
        lit(get_shuffle_partitions(candidates_df.sparkSession)),
    )
    salted_window = Window.partitionBy(text_bytes, "salt").orderBy(doc_id_desc)
    full_salted_window = salted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    salted_df = stored(
        candidates_df.withColumn("salt", salt).select(
            "row",
            struct(
                first("row.doc_id").over(full_salted_window),
                "salt",
                xxhash64(text_bytes),
            ).alias("part"),
            count("*").over(full_salted_window).alias("part_size"),
            (row_number().over(salted_window) == 1).alias("leads_part"),
        )
    )
    leader_window = Window.partitionBy(text_bytes).orderBy(doc_id_desc)
    full_leader_window = leader_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subgroups_df = salted_df.filter("leads_part").select(
        "part",
        first("row.doc_id").over(full_leader_window).alias("keep_id"),
        F.sum("part_size").over(full_leader_window).alias("group_size"),
        (row_number().over(leader_window) == 1).alias("leads_group"),
    )
    is_kept = col("leads_part") & col("leads_group")
    return salted_df.join(broadcast_if_small(subgroups_df), "part").select(
        "row", "keep_id", "group_size", is_kept.alias("kept")
    )
