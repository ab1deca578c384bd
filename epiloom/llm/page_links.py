"""Link pages to earlier pages they may duplicate, so that only those pairs need to be compared.

A page is ``WINDOWS_PER_PAGE`` consecutive word windows of a document. Windows are bucketed by their
64-bit hash and shuffled as arrays, which take about half the bytes of one row per window. Each chunk
of documents is deduplicated map-side and emits a given window for only one document, which avoids
bucket skew even when a third of the corpus shares a passage.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from epiloom.llm.batches import (
    CHUNK_BYTES,
    build_list_array,
    map_chunks,
    ranges,
    encode_words,
    hash_word_windows,
)
from epiloom.sources.sizes import get_shuffle_partitions

WINDOWS_PER_PAGE = 128

_LINK_SCHEMA = "doc_id: bigint, page: int, source_id: bigint, source_page: int"
_BUCKET_SCHEMA = f"bucket int, hashes array<bigint>, doc_ids array<bigint>, pages array<int>, links array<struct<{_LINK_SCHEMA}>>"


def find_page_links(texts: DataFrame, window_size: int) -> DataFrame:
    """Return distinct (doc_id, page, source_id, source_page) rows, where ``source_id < doc_id``.

    For each window that also occurs in an earlier document, its page is linked to one source page containing it.
    """
    num_partitions = get_shuffle_partitions(texts)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_buckets = num_partitions * math.ceil(text_bytes / CHUNK_BYTES / num_partitions)
    bucketed_windows = map_chunks(
        texts,
        lambda chunk: _bucket_window_hashes(chunk, window_size, num_buckets),
        _BUCKET_SCHEMA,
    )
    by_bucket = bucketed_windows.repartitionById(num_partitions, "bucket").groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(_link_bucket, f"struct<{_LINK_SCHEMA}>").distinct()


def _bucket_window_hashes(
    chunk: pa.RecordBatch, window_size: int, num_buckets: int
) -> pa.RecordBatch:
    hashes, counts = hash_word_windows(encode_words(chunk["text"]), window_size)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
    pages = (ranges(0, counts) // WINDOWS_PER_PAGE).astype(np.int32)
    resolved_idx, links = _link_duplicate_windows(hashes, doc_ids, pages)
    unresolved_idx = np.delete(np.arange(len(hashes)), resolved_idx)
    bucket_ids = (hashes[unresolved_idx] % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, bucket_sizes = np.unique(bucket_ids[order], return_counts=True)
    unresolved_idx = unresolved_idx[order]
    # Attach the links found within this chunk to one arbitrary output row.
    link_counts = np.zeros(len(nonempty_buckets), np.int64)
    link_counts[hashes[:1] % max(len(nonempty_buckets), 1)] = len(links)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "hashes": build_list_array(hashes[unresolved_idx], bucket_sizes),
            "doc_ids": build_list_array(doc_ids[unresolved_idx], bucket_sizes),
            "pages": build_list_array(pages[unresolved_idx], bucket_sizes),
            "links": build_list_array(links, link_counts),
        }
    )


def _link_bucket(bucket: pa.Table) -> pa.Table:
    flattened = {
        name: bucket[name].combine_chunks().flatten()
        for name in ("hashes", "doc_ids", "pages", "links")
    }
    _, links = _link_duplicate_windows(
        flattened["hashes"].to_numpy(),
        flattened["doc_ids"].to_numpy(),
        flattened["pages"].to_numpy(),
    )
    return pa.Table.from_struct_array(
        pa.concat_arrays([links, flattened["links"].cast(links.type)])
    )


def _link_duplicate_windows(
    hashes: np.ndarray, doc_ids: np.ndarray, pages: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the indices of resolved windows and links to the page where each duplicate first occurs.

    Occurrences in the earliest document are not linked here, so one per page is left unresolved.
    """
    order = np.argsort(hashes)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[ties] = is_duplicate[ties + 1] = True
    dup_idx = order[is_duplicate]
    dup_idx = dup_idx[np.lexsort((pages[dup_idx], doc_ids[dup_idx], hashes[dup_idx]))]
    is_earliest = np.ones(len(dup_idx), bool)
    is_earliest[1:] = np.diff(hashes[dup_idx]) != 0
    source_idx = dup_idx[is_earliest][np.cumsum(is_earliest) - 1]
    is_cross_doc = doc_ids[dup_idx] != doc_ids[source_idx]
    resolved_idx = dup_idx[
        is_cross_doc | (~is_earliest & (pages[dup_idx] == np.roll(pages[dup_idx], 1)))
    ]
    linked_idx = dup_idx[is_cross_doc]
    source_idx = source_idx[is_cross_doc]
    names = ["doc_id", "page", "source_id", "source_page"]
    links = pa.table(
        [
            doc_ids[linked_idx],
            pages[linked_idx],
            doc_ids[source_idx],
            pages[source_idx],
        ],
        names,
    )
    links = links.group_by(names, use_threads=False).aggregate([])
    return resolved_idx, pa.StructArray.from_arrays(
        [links[name].combine_chunks() for name in names], names
    )
