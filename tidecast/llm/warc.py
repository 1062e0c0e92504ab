"""Web pages as WARC archives: writing with deduplicated payloads, and reading back.

A page is written as segments of bounded size, one table row each, so a long payload is
never copied as a whole. Each segment carries the digest of the payload up to its end.
Pages repeating an earlier page's payload become revisit records without it.

Spark's own file formats do the input and output: a record always ends with two line
breaks, which is the text writer's line separator, so archives can lie in any store that
Spark reaches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.membership import with_possible_member
from tidecast.session import cut_lineage

SEGMENT_CHARS = 65_536
SEGMENTS_PER_FILE = 2_000
SMALLEST_REVISIT = 100       # bytes; shorter payloads are stored again
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
# Ids that may be missing are text in Python, as a column with gaps would turn them into floats.
_ROW = ("page_id bigint, segment int, last boolean, record_type string, refers_to string, "
        "payload_bytes bigint, payload_digest string, data binary")


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write ``pages`` as uncompressed WARC 1.1 files into the new folder ``path``.

    Each page becomes a response record or, if a page with a smaller id has the same
    payload of at least 100 bytes, a revisit record that refers to the smallest such id.
    The payload is the HTML in UTF-8; null counts as empty. ``date`` (ISO 8601, UTC) is the
    records' WARC-Date. Ids must be unique integers; other columns are ignored; a null
    URL is left out. An empty table gives a folder without records.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
        F.octet_length(html).cast("bigint").alias("payload_bytes"), html.alias("html"))
    digests = rows.where(F.col("payload_bytes") >= SMALLEST_REVISIT).select("page_id", "digest")
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("first"),
                                           F.count("page_id").alias("n"))
             .where("n > 1").drop("n"))
    revisits = cut_lineage(digests.join(first, "digest").where("page_id != first").select(
        "page_id", F.col("first").cast("string").alias("refers_to")))
    # Only pages that may be revisits are shuffled; the others are written where they are read.
    known = with_possible_member(rows, "page_id", revisits, "page_id", "near")
    others = known.where("not near").withColumn("refers_to", F.lit(None).cast("string"))
    joined = known.where("near").join(revisits, "page_id", "left")
    records = others.unionByName(joined).drop("near").mapInPandas(_segments(date), "value string")
    (records.write.option("lineSep", _END).option("maxRecordsPerFile", SEGMENTS_PER_FILE)
     .text(path))


def _segments(date: str):
    def record(page: int, number: int, kind: str, length: int, extra: list[str]) -> str:
        name = uuid.uuid5(uuid.NAMESPACE_OID, f"{page}/{number}")
        return "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>",
                            f"WARC-Date: {date}", f"X-Page-ID: {page}", *extra,
                            f"Content-Length: {length}"]) + _END

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, held = [], 0
            for page in batch.itertuples():
                common = [f"WARC-Payload-Digest: sha256:{page.digest}",
                          f"X-Payload-Length: {page.payload_bytes}"]
                if page.url:
                    common.append("WARC-Target-URI: " + "".join(str(page.url).split()))
                if page.refers_to:
                    first = int(page.refers_to)
                    origin = uuid.uuid5(uuid.NAMESPACE_OID, f"{first}/1")
                    values.append(record(page.page_id, 1, "revisit", len(_HTTP), [
                        *common, "Content-Type: application/http; msgtype=response",
                        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                        "identical-payload-digest",
                        f"WARC-Refers-To: <urn:uuid:{origin}>", f"X-Refers-To-Page: {first}"])
                        + _HTTP)
                    continue
                running = hashlib.sha256()
                parts = range(0, max(1, len(page.html)), SEGMENT_CHARS)
                origin = uuid.uuid5(uuid.NAMESPACE_OID, f"{page.page_id}/1")
                for number, start in enumerate(parts, 1):
                    text = page.html[start:start + SEGMENT_CHARS]
                    data = text.encode()
                    running.update(data)
                    head = _HTTP if number == 1 else ""
                    extra = ["Content-Type: application/http; msgtype=response", *common
                             ] if number == 1 else [f"WARC-Segment-Origin-ID: <urn:uuid:{origin}>"]
                    if len(parts) > 1:
                        extra += [f"WARC-Segment-Number: {number}",
                                  f"X-Digest-So-Far: sha256:{running.hexdigest()}"]
                        if number == len(parts):
                            extra.append("WARC-Segment-Total-Length: "
                                         f"{page.payload_bytes + len(_HTTP)}")
                    values.append(record(page.page_id, number,
                                         "response" if number == 1 else "continuation",
                                         len(head) + len(data), extra) + head + text)
                    held += len(data)
                    if held > 8_000_000:
                        yield pd.DataFrame({"value": values})
                        values, held = [], 0
            if values:
                yield pd.DataFrame({"value": values})

    return build


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives below ``path``.

    Columns ``page_id, record_type, refers_to, payload_bytes, payload_digest``. Length and
    digest of a response are computed from the payload read, segment by segment; those of
    a revisit are the ones it records. A payload that differs from its recorded digest, or
    lacks a segment, raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInPandas(_parse, _ROW)
    # Records in one piece are settled already; only the others bring their data along.
    return (segments.repartition("page_id").sortWithinPartitions("page_id", "segment")
            .mapInPandas(_join, "page_id bigint, record_type string, refers_to string, "
                                "payload_bytes bigint, payload_digest string")
            .withColumn("refers_to", F.col("refers_to").cast("bigint")))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    at, end = 0, _END.encode()
    while at < len(content):
        stop = content.index(end, at)
        lines = content[at:stop].decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        begin = stop + len(end)
        at = begin + int(headers["content-length"])
        if not lines[0].startswith("WARC/") or content[at:at + len(end)] != end:
            raise ValueError(f"malformed WARC record before byte {at}")
        yield headers, content[begin:at]
        at += len(end)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in _ROW.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for head, block in parse_records(content):
                kind, digest = head["warc-type"], head.get("warc-payload-digest", "")[7:] or None
                number = int(head.get("warc-segment-number", 1))
                data = block if number > 1 else block.partition(_END.encode())[2]
                whole = "warc-segment-number" not in head
                length = int(head.get("x-payload-length", 0))
                if whole and kind == "response":
                    _check(head["x-page-id"], digest, hashlib.sha256(data).hexdigest())
                    length = len(data)
                rows.append((int(head["x-page-id"]), number,
                             whole or "warc-segment-total-length" in head, kind,
                             head.get("x-refers-to-page"), length, digest,
                             None if whole else data))
            yield pd.DataFrame(rows, columns=names).astype({"refers_to": object})


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest segmented payloads in order; the state passes from row to row."""
    first, running, length = None, None, 0
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.data is None:
                done.append((row.page_id, row.record_type, row.refers_to, row.payload_bytes,
                             row.payload_digest))
                continue
            if (row.segment == 1) != (first is None):
                raise ValueError(f"a segment is missing before page {row.page_id}")
            if row.segment == 1:
                first, running, length = row, hashlib.sha256(), 0
            running.update(row.data)
            length += len(row.data)
            if row.last:
                _check(row.page_id, first.payload_digest, running.hexdigest())
                done.append((row.page_id, first.record_type, None, length, running.hexdigest()))
                first = None
        frame = pd.DataFrame(done, columns=["page_id", "record_type", "refers_to",
                                            "payload_bytes", "payload_digest"])
        yield frame.astype({"refers_to": object, "record_type": object,
                            "payload_digest": object})
    if first is not None:
        raise ValueError(f"a segment is missing at the end of page {first.page_id}")


def _check(page: object, recorded: str | None, computed: str) -> None:
    if recorded != computed:
        raise ValueError(f"payload of page {page} has digest {computed}, not {recorded}")
