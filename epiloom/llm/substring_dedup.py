"""Exact substring deduplication: remove passages found in earlier documents, using sharded suffix automata.

1. The reference set consists of the pages that a later page may duplicate (``find_page_links``). It is
   partitioned into shards of bounded size, and one suffix automaton is built per shard.
2. The later (query) pages are streamed through the automata containing their sources to compute
   matching statistics. Words are compared exactly, so a hash collision never causes a removal.
3. The maximal spans of matches that meet the length threshold are removed from the texts.

The automata are broadcast if the whole reference set is within the broadcast threshold. Otherwise, each
automaton stays in the task that builds it and its pages are shuffled there; the result is the same.
"""

import math
import pickle
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from epiloom.llm.batches import map_chunks
from epiloom.llm.frames import (
    WHITE_SPACE,
    WORD_PATTERN,
    join_on_doc_id,
    repartition_if_small,
    stored,
    with_struct_fields,
)
from epiloom.llm.page_links import WINDOWS_PER_PAGE, find_page_links
from epiloom.llm.suffix_automaton import SuffixAutomaton, merge_spans
from epiloom.sources.sizes import get_shuffle_partitions

# Number of consecutive source pages colocated in a shard, so that a query page rarely needs two shards.
_PAGES_PER_SECTION = 32
_WORD_AND_SPACE_PATTERN = re.compile(f"{WORD_PATTERN}[{WHITE_SPACE}]*".encode())

_PAGE_SCHEMA = "shard int, is_reference boolean, doc_id bigint, start int, words binary"
_PAGE_ARROW_TYPE = pa.struct(
    {
        "shard": pa.int32(),
        "is_reference": pa.bool_(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "words": pa.binary(),
    }
)
_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_SPAN_ARROW_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<array<int>>, kept_text binary"
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.list_(pa.int32())),
        "kept_text": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 100_000,
    broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` ([start, end) word offsets) and ``kept_text``,
    replacing existing columns with those names. Words are removed with their trailing whitespace.
    Matches are computed on the original input, and repeats within a document are kept. An automaton
    uses about 500 bytes per word in its shard, or 50 when broadcast.

    Texts are never truncated. Null or blank texts have no words and are left unchanged. Rows with the
    same ``doc_id`` count as one document: they do not match each other and have the same spans removed.
    Rows with a null id are excluded from matching. Empty input produces empty output.
    """
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), "text")
    ).dropna()
    spans = _find_repeated_spans(texts, min_words, shard_words, broadcast_words)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("removed_spans")
    )
    removal_struct = arrow_udf(_remove_spans_batch, _REMOVAL_SCHEMA)(
        col("text").cast("binary"), "removed_spans"
    )
    result = with_struct_fields(join_on_doc_id(docs, spans_by_doc), removal_struct)
    return result.withColumn(
        "kept_text", coalesce(col("kept_text").cast("string"), "text")
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    words_per_page = WINDOWS_PER_PAGE + min_words - 1
    links = _salt_hot_sources(
        stored(find_page_links(texts, min_words)),
        max(4 * shard_words // words_per_page, 1),
    )
    num_reference_words = (
        words_per_page
        * links.select("source_id", "source_page", "lane").distinct().count()
    )
    num_shards = max(
        math.ceil(num_reference_words / shard_words), get_shuffle_partitions(texts)
    )
    links = links.withColumn(
        "shard",
        pmod(xxhash64("source_id", _source_section_id(), "lane"), lit(num_shards)).cast(
            "int"
        ),
    )
    reference_requests = links.selectExpr(
        "source_id AS doc_id", "source_page AS page", "shard", "true AS is_reference"
    )
    query_requests = links.selectExpr(
        "doc_id", "page", "shard", "false AS is_reference"
    )
    pages = _read_pages(texts, reference_requests.union(query_requests), words_per_page)
    if num_reference_words <= broadcast_words:
        return _match_by_broadcast(stored(pages), min_words)

    def match_shard(shard: pa.Table) -> pa.Table:
        query_pages = shard.filter(pc.invert(shard["is_reference"])).to_pylist()
        return pa.table(_match_pages(_build_automaton(shard), query_pages, min_words))

    return (
        pages.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(match_shard, _SPAN_SCHEMA)
    )


def _source_section_id() -> Column:
    return floor(col("source_page") / _PAGES_PER_SECTION)


def _salt_hot_sources(links: DataFrame, pages_per_salt: int) -> DataFrame:
    """Salt links to heavily duplicated sources to reduce skew. The source is replicated per salt value (``lane``)."""
    links = links.withColumn("section", _source_section_id())
    salt_counts = links.groupBy("source_id", "section").agg(
        ceil(count("*") / pages_per_salt).alias("lanes")
    )
    links = links.join(
        stored(salt_counts.filter("lanes > 1")), ["source_id", "section"], "left"
    )
    return links.withColumn("lane", pmod(xxhash64("doc_id"), coalesce("lanes", lit(1))))


def _read_pages(
    texts: DataFrame, page_requests: DataFrame, words_per_page: int
) -> DataFrame:
    def extract_pages(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        contents = chunk["text"].cast(pa.binary()).to_pylist()
        for doc_id, content, requests in zip(
            chunk["doc_id"].to_pylist(), contents, chunk["requests"].to_pylist()
        ):
            words = content.split()
            for request in requests:
                start = request["page"] * WINDOWS_PER_PAGE
                page = b" ".join(words[start : start + words_per_page])
                rows.append(
                    (request["shard"], request["is_reference"], doc_id, start, page)
                )
        return pa.RecordBatch.from_struct_array(pa.array(rows, _PAGE_ARROW_TYPE))

    requests_agg = collect_set(struct("page", "shard", "is_reference")).alias(
        "requests"
    )
    return map_chunks(
        join_on_doc_id(
            texts, page_requests.groupBy("doc_id").agg(requests_agg), "inner"
        ),
        extract_pages,
        _PAGE_SCHEMA,
    )


def _match_by_broadcast(pages: DataFrame, min_words: int) -> DataFrame:
    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_build_automaton(shard))],
            }
        )

    automata = (
        pages.filter("is_reference")
        .groupBy("shard")
        .applyInArrow(build_serialized_automaton, "shard int, automaton binary")
    )
    broadcast_automata = pages.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, query_pages in groupby(rows, itemgetter("shard")):
            yield _match_pages(
                pickle.loads(broadcast_automata.value[shard_id]), query_pages, min_words
            )

    # Sort by shard so that each task deserializes one automaton at a time.
    return (
        pages.filter("NOT is_reference")
        .sortWithinPartitions("shard")
        .mapInArrow(match_partition, _SPAN_SCHEMA)
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    reference_pages = shard.filter(shard["is_reference"])
    return SuffixAutomaton(
        zip(
            reference_pages["doc_id"].to_pylist(),
            map(bytes.split, reference_pages["words"].to_pylist()),
        )
    )


def _match_pages(
    automaton: SuffixAutomaton, pages: Iterable[dict], min_words: int
) -> pa.RecordBatch:
    spans = [
        (page["doc_id"], page["start"] + start, page["start"] + end)
        for page in pages
        for start, end in automaton.repeated_spans(
            page["words"].split(), page["doc_id"], min_words
        )
    ]
    return pa.RecordBatch.from_struct_array(pa.array(spans, _SPAN_ARROW_TYPE))


def _remove_spans_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans(content.as_py() or b"", doc_spans or [])
        for content, doc_spans in zip(contents, spans.to_pylist())
    ]
    return pa.array(results, _REMOVAL_ARROW_TYPE)


def _remove_spans(content: bytes, spans: list[list[int]]) -> tuple:
    """Return the word count, removed word count, merged spans and remaining text.

    With no spans the text is None, which avoids sending unchanged text back to the JVM.
    """
    if not spans:
        return len(content.split()), 0, [], None
    words = _WORD_AND_SPACE_PATTERN.findall(content)
    spans = merge_spans(
        (start, min(end, len(words)))
        for start, end in sorted(spans)
        if start < len(words)
    )
    output_parts = [content.removesuffix(content.lstrip())]
    previous_end = 0
    for start, end in spans:
        output_parts += words[previous_end:start]
        previous_end = end
    return (
        len(words),
        sum(end - start for start, end in spans),
        spans,
        b"".join(output_parts + words[previous_end:]),
    )
