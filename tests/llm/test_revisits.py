"""Tests for reading WARC records and resolving not-modified revisits. The crawl data is synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from epiloom.llm.revisits import canonical_url, resolve_revisits
from epiloom.llm.warc import parse_records, read_warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe, get_physical_plan, session_settings

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
BINARY_PAYLOAD = b"\xff\xfe\x00 no text \r\n\r\nWARC/1.1\r\n" * 40_000


def record(
    record_type: str,
    name: str,
    url: str | None,
    minute: int | None,
    status_and_headers: str,
    body: bytes = b"",
    extra: str = "",
) -> bytes:
    block = f"HTTP/1.1 {status_and_headers}\n\n".replace("\n", "\r\n").encode() + body
    date = (
        None
        if minute is None
        else f"{START_TIME + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": name,
        "warc-target-uri": url,
        "WARC-Date": date,
    }
    header_lines = "".join(
        f"{field}: {value}\n" for field, value in fields.items() if value
    )
    return (
        f"WARC/1.1\n{header_lines}{extra}Content-Length: {len(block)}\n\n".replace(
            "\n", "\r\n"
        ).encode()
        + block
    )


def response(
    name: str,
    url: str | None,
    minute: int | None,
    headers: str = "",
    body: bytes = b"page",
) -> bytes:
    return record("response", name, url, minute, f"200 OK{headers}", body)


def revisit(name: str, url: str | None, minute: int | None, headers: str = "") -> bytes:
    return record("revisit", name, url, minute, f"304 Not Modified{headers}")


def generate_crawl_history() -> list[tuple]:
    rng = random.Random(1)
    urls = rng.choices(["hot.test/", "a.test/", "b.test/"], [20, 1, 1], k=600)
    return [
        (rng.random() < 0.1, f"h{i:03d}", url, rng.randrange(3000))
        for i, url in enumerate(urls)
    ]


@pytest.fixture(scope="module")
def resolved(spark) -> list:
    stored_headers = '\nETag: "v1"\nContent-Length: 4\nSet-Cookie: a\nSet-Cookie: b\nServer: one\n two\nX-Hop: old'
    revisit_headers = '\netag: W/"v1"\nContent-Length: 0\nset-cookie: c\nConnection: close, X-Hop\nX-Hop: new\nAge: 3'
    records = [
        *[response("tagged", "http://www.Site.test:80/a?y=2&x=1", 0, stored_headers)]
        * 2,
        record("response", "failed", "site.test/a?x=1&y=2", 5, "503 Unavailable"),
        record(
            "response",
            "cut",
            "site.test/a?x=1&y=2",
            6,
            "200 OK",
            extra="WARC-Truncated: length\n",
        ),
        *[
            revisit(
                "same",
                "<https://site.test/a?x=1&utm_source=z&y=2#top>",
                500,
                revisit_headers,
            )
        ]
        * 2,
        revisit("changed", "site.test/a?x=1&y=2", 9, '\nETag: "v2"'),
        revisit("simultaneous", "site.test/a?x=1&y=2", 0, '\nETag: "v1"'),
        response("dated", "site.test/b", 0, "\nLast-Modified: Monday", BINARY_PAYLOAD),
        revisit("by date", "site.test/b", 1, "\nLast-Modified: Monday"),
        revisit("other date", "site.test/b", 1, "\nLast-Modified: Friday"),
        response("undated", "site.test/c", None),
        response("nowhere", None, 0),
        revisit("after undated", "site.test/c", 1),
        revisit("no url", None, 1),
        revisit("no date", "site.test/b", None),
        record("revisit", "by digest", "site.test/b", 2, "200 OK"),
        *(
            (response if is_response else revisit)(*visit)
            for is_response, *visit in generate_crawl_history()
        ),
        None,
        b"",
        b"not a record \xff",
    ]
    records_df = with_conflicting_columns(
        create_dataframe(spark, [(content,) for content in records], "record binary"),
        "block",
        "url",
    )
    return resolve_revisits(
        with_conflicting_columns(
            parse_records(records_df), "outcome", "original", "period"
        )
    ).collect()


def test_cache_validators_determine_outcome(resolved):
    handwritten_rows = [row for row in resolved if not row.record_id.startswith("h")]
    assert sorted(
        (row.record_id, row.outcome, row.original_id, row.payload)
        for row in handwritten_rows
    ) == [
        ("after undated", "no_response", None, None),
        ("by date", "resolved", "dated", BINARY_PAYLOAD),
        ("changed", "mismatch", "tagged", None),
        ("no date", "no_response", None, None),
        ("no url", "no_response", None, None),
        ("other date", "mismatch", "dated", None),
        *[("same", "resolved", "tagged", b"page")] * 2,
        ("simultaneous", "no_response", None, None),
    ]


def test_only_permitted_headers_are_updated(resolved):
    headers = next(row.http_headers for row in resolved if row.record_id == "same")
    unchanged = [("content-length", "4"), ("server", "one two"), ("x-hop", "old")]
    assert headers == [
        *unchanged,
        ("etag", 'W/"v1"'),
        ("set-cookie", "c"),
        ("age", "3"),
    ]


def test_as_of_join_matches_brute_force(resolved):
    actual = {row.record_id: (row.original_id, row.outcome) for row in resolved}
    visits = generate_crawl_history()
    for _, record_id, url, minute in (visit for visit in visits if not visit[0]):
        prior_responses = [
            (visit_minute, visit_id)
            for is_response, visit_id, visit_url, visit_minute in visits
            if is_response and visit_url == url and visit_minute < minute
        ]
        assert actual[record_id] == (
            (max(prior_responses)[1], "unvalidated")
            if prior_responses
            else (None, "no_response")
        )


def test_skewed_url_is_spread_across_partitions_with_one_shuffle_per_side(
    spark, as_if_large
):
    hot_responses = [response("hot", "hot.test/", 0, body=b"hot")] * 50
    hot_revisits = [revisit("again", "hot.test/", 1)] * 200
    other_records = [
        response("cold", "cold.test/", 0),
        revisit("once", "cold.test/", 1),
        revisit("lost", "lost.test/", 1),
    ]
    records_df = create_dataframe(
        spark,
        [(content,) for content in (*hot_responses, *hot_revisits, *other_records)],
        "record binary",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = resolve_revisits(parse_records(records_df))
        rows = result.select(
            "record_id", "payload", spark_partition_id().alias("task")
        ).collect()
        # One shuffle for the revisits and one for the payloads.
        assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(result))) == 2
    assert sorted(row[:2] for row in rows) == [
        *[("again", b"hot")] * 200,
        ("lost", None),
        ("once", b"page"),
    ]
    assert len({row.task for row in rows if row.record_id == "again"}) > 2


def test_canonical_urls(spark):
    expected = {
        "HTTP://user:pw@WWW.Example.test.:443": "example.test/",
        "https://example.test:8080/A/b/?b=1&a=2&&gclid=x#c": "example.test:8080/A/b/?a=2&b=1",
        "example.test?utm_source=feed": "example.test/",
        "/only/a/path": None,
        "": None,
        None: None,
    }
    urls_df = create_dataframe(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_read_warc_returns_only_complete_records(spark, tmp_path):
    records = [
        response("a", "a.test", 0, body=BINARY_PAYLOAD),
        revisit("b", "a.test", 1),
    ]
    record_to_truncate = response(
        "c", "a.test", 2, body=random.Random(1).randbytes(999)
    )
    (tmp_path / "plain.warc").write_bytes(
        b"\r\n\r\n".join([*records, b"noise", record_to_truncate[:-9]])
    )
    members = [
        gzip.compress(content + b"\r\n\r\n")
        for content in (*records, record_to_truncate)
    ]
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members)[:-99])
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path)).collect()
    ) == sorted(records * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        resolve_revisits(
            parse_records(create_dataframe(spark, [], "record binary"))
        ).collect()
        == []
    )
