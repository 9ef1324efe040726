"""Write indexed WARC archives and read them back with byte-range requests.

Records are WARC 1.1, each compressed as a separate gzip member. Writing produces one index row per
record with its file, offset, length, URL and payload digest. To read, filter the index. The selected
records are sorted by offset and nearby ranges are coalesced into one request, so point lookups need
only a few small reads and full scans use large sequential reads.

Each task attempt writes its own files, and the index references only those from successful attempts.
The index, not a directory listing, is therefore the source of truth for an archive's contents.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from starfold.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from starfold.llm.sieve import split_by_bitmap_filter
from starfold.llm.words import utf8_bytes
from starfold.operators.skew import (
    hot_keys_from_counts,
    join_with_hot_keys,
    join_dimension,
)
from starfold.session import shuffle_partitions
from starfold.sources.storage import (
    TableStore,
    frees_scratch,
    materialize,
    qualified_path,
)

SUPPORTED_URI_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")
MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
COMPRESSION_LEVEL = 1
# Reads are partitioned by file and byte window. A coalesced request spans at most WINDOW_BYTES
# and contains no gap larger than MAX_GAP_BYTES.
WINDOW_BYTES = 2 << 20
MAX_GAP_BYTES = 64 << 10

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "digest": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's WARC header fields and uncompressed record. A revisit's block contains only the HTTP headers."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = _sha1_digest(payload)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return fields, header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed record into a page. Raise ``ValueError`` if its version, length or digest is invalid."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body[: -len(_BLANK_LINE)]
    digest = fields["WARC-Payload-Digest"]
    payload = (
        block.partition(_BLANK_LINE)[2] if fields["WARC-Type"] == "response" else None
    )
    is_well_formed = version.startswith("WARC/") and len(block) == int(
        fields["Content-Length"]
    )
    if not is_well_formed or (payload is not None and _sha1_digest(payload) != digest):
        raise ValueError(f"The WARC record {fields['WARC-Record-ID']} is damaged.")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    parsed = {"record_type": fields["WARC-Type"], "digest": digest, "payload": payload}
    return {"page_id": page_id, "refers_to": refers_to, **parsed}


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by ``offset``, so that each group can be fetched in one range request."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > MAX_GAP_BYTES
            or entry["offset"] + entry["length"] - group[0]["offset"] > WINDOW_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_warc_files(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    with ExitStack() as stack:
        offset = FILE_BYTES
        for batch in batches:
            entries = []
            for page in batch.to_pylist():
                if offset >= FILE_BYTES:
                    stack.close()
                    file_name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = file_system.open_output_stream(
                        f"{path}/{file_name}", None, buffer_size=WINDOW_BYTES
                    )
                    stack.enter_context(stream)
                fields, record = format_record(page, date)
                length = stream.write(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
                metadata = {
                    "record_type": fields["WARC-Type"],
                    "digest": fields["WARC-Payload-Digest"],
                }
                entries.append(
                    {
                        **page,
                        **metadata,
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _fetch_records(folder: str, entries: Iterable[dict]) -> Iterator[dict]:
    file_system, path = _resolve_file_system(folder)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_ranges(file_entries):
                start = group[0]["offset"]
                range_bytes = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                for entry in group:
                    member = range_bytes[
                        entry["offset"]
                        - start : entry["offset"]
                        - start
                        + entry["length"]
                    ]
                    yield {**parse_record(gzip.decompress(member)), "url": entry["url"]}


def _read_warc_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in _fetch_records(
        folder, (entry for batch in batches for entry in batch.to_pylist())
    ):
        buffer.append(record)
        buffered_bytes += len(_HTTP_HEADER_TEMPLATE) + len(record["payload"] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to`` and ``original_url`` to pages with a duplicate payload, without shuffling the other pages."""
    content_hash = unhex(sha2("payload", 256))
    eligible = pages.where(
        isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    page_hashes = materialize(
        eligible.select("page_id", "url", content_hash.alias("content"))
    )
    canonical_page = F.max(
        struct(col("page_id").alias("refers_to"), col("url").alias("original_url"))
    )
    groups = page_hashes.groupBy("content").agg(
        count("*").alias("count"), canonical_page.alias("latest")
    )
    groups = materialize(
        groups.where(col("count") > 1).select("content", "count", "latest.*")
    )
    duplicates = join_with_hot_keys(
        page_hashes.drop("url"),
        groups.drop("count"),
        ["content"],
        hot_keys_from_counts(groups, ["content"]),
    )
    revisits = materialize(
        duplicates.where(col("page_id") != col("refers_to")).distinct()
    )
    candidates, non_candidates = split_by_bitmap_filter(pages, revisits, "page_id")
    with_references = (
        candidates.withColumn("content", content_hash)
        .join(revisits, ["page_id", "content"], "left")
        .drop("content")
    )
    return non_candidates.unionByName(with_references, allowMissingColumns=True)


class WarcArchive:
    """An archive consisting of a store's ``index`` table and the WARC files under ``<folder>/records``.

    Tasks open the files through PyArrow, which handles the ``SUPPORTED_URI_SCHEMES`` and reads credentials
    from the environment, not from Spark's Hadoop configuration. The constructor fails fast if PyArrow
    cannot reach the folder.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.records_folder = qualified_path(store.spark, f"{store.folder}/records")
        if self.records_folder.partition(":")[0] not in SUPPORTED_URI_SCHEMES:
            raise ValueError(
                f"An archive must lie on one of {SUPPORTED_URI_SCHEMES}, unlike {self.records_folder}."
            )
        file_system, path = _resolve_file_system(self.records_folder)
        file_system.get_file_info(path)

    @property
    def index(self) -> DataFrame:
        """Each record's ``page_id``, ``url``, ``record_type``, ``digest``, ``file``, ``offset`` and ``length``."""
        return self.store.read("index")

    @frees_scratch
    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
    ) -> DataFrame:
        """Write one record per row from its ``page_id``, ``url`` and full ``html``, and return the new index.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
        id is written as a response and the others as revisits that reference it. Null html becomes an
        empty payload, a missing URL is written as ``about:blank``, and a row without an id is always a
        response. Duplicate rows each get a record, other columns are ignored, and empty input gives an
        empty index.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payloads = pages.select(
            col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
        )
        records = limit_arrow_batch_size(
            _with_revisit_references(payloads, min_revisit_bytes)
        )
        entries = records.mapInArrow(
            partial(_write_warc_files, self.records_folder, date),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        return self.store.write("index", entries)

    def records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries as stored: revisits have ``refers_to`` but no payload."""
        window_id = floor(col("offset") / WINDOW_BYTES)
        ranges = entries.select("url", "file", "offset", "length")
        partitioned = ranges.repartition(
            shuffle_partitions(self.store.spark), "file", window_id
        )
        read_partition = partial(_read_warc_files, self.records_folder)
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, entries: DataFrame) -> DataFrame:
        """Like `records`, but resolve each revisit's payload from its response, even if that is not in ``entries``."""
        is_revisit = col("record_type") == "revisit"
        revisits = materialize(self.records(entries.where(is_revisit)).drop("payload"))
        response_keys = revisits.select(
            col("refers_to").alias("page_id"), "digest"
        ).distinct()
        responses = self.index.join(
            response_keys, response_keys.columns
        ).dropDuplicates(response_keys.columns)
        originals = self.records(responses).select(
            col("page_id").alias("refers_to"), "digest", "payload"
        )
        resolved = join_dimension(
            revisits, materialize(originals), ["refers_to", "digest"]
        )
        return self.records(entries.where(~is_revisit)).unionByName(resolved)
