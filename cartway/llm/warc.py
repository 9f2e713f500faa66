"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, octet_length, substring, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartway.llm.batches import iter_text_chunks
from cartway.llm.html_text import Page, parse_page
from cartway.llm.warc_records import (
    BLANK_LINE,
    MalformedRecordError,
    Message,
    declared_length,
    decode_body,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
)

_DERIVED_SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string, date string,
    source_payload_digest string, source_intact boolean, block_digest string, problem string, record binary"""
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_RECORD_START = b"WARC/1."


def derive_records(archive: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record from each response in the binary ``record`` column.

    Both reference the response in WARC-Refers-To and copy its target URI, date and digests. The
    metadata block is JSON containing all WARC and HTTP headers of the source in order, the page's
    title, meta tags and links, and the conversion record's id. The conversion block is the full
    visible text in UTF-8. Each output row has the serialised ``record``, its main fields as
    columns, and ``source_intact``, which indicates whether the response matches its declared
    digests. Other input columns are passed through only if listed in ``keep``.

    A response that is not HTML or plain text produces only metadata, as does one that cannot be
    decoded, with the error in ``problem``. An empty page produces an empty conversion. A null or
    malformed record produces one row with only ``problem`` set; other record types are skipped.
    Ids are derived deterministically from the response's id, so reruns and duplicate rows produce
    identical bytes. Empty input produces empty output, and no shuffle is required.
    """
    derived_schema = StructType.fromDDL(_DERIVED_SCHEMA)
    if conflicts := {name.lower() for name in keep} & set(derived_schema.names):
        raise ValueError(f"Rename these columns to keep them: {sorted(conflicts)}")
    schema = StructType([*archive.select(*keep).schema, *derived_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    derived_arrow_schema = to_arrow_schema(derived_schema)

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_chunks(batch["record"], 1 << 21)
        ):
            indexed_rows = [
                (i, row)
                for i, raw in enumerate(chunk["record"].to_pylist())
                for row in _derive_from_response(raw)
            ]
            source_indices = pa.array([i for i, _ in indexed_rows], pa.int32())
            rows = pa.RecordBatch.from_pylist(
                [row for _, row in indexed_rows], derived_arrow_schema
            )
            yield pa.record_batch(
                [chunk[name].take(source_indices) for name in keep] + rows.columns,
                schema=arrow_schema,
            )

    return archive.select(*keep, col("record").cast("binary")).mapInArrow(
        derive_partition, schema
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one binary ``record`` per row, without loading whole files.

    Spark splits the input at every apparent record boundary, and the declared Content-Length is
    used to reassemble records whose block contains the delimiter. If an input split of a large
    uncompressed file ends at such a delimiter, the fragments are returned as malformed records.
    """

    def reassemble_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, missing_bytes, last_split_id = [], 0, None
        for batch in batches:
            records = []
            for split_id, fragment in zip(
                batch["split"].to_pylist(), batch["piece"].to_pylist()
            ):
                fragment = (
                    _RECORD_START + fragment.removeprefix(_RECORD_START) + BLANK_LINE
                )
                if missing_bytes > 0 and split_id == last_split_id:
                    buffer.append(fragment)
                    missing_bytes -= len(fragment)
                    continue
                records += _assemble_record(buffer, missing_bytes)
                buffer = [fragment]
                missing_bytes = _missing_bytes(fragment)
                last_split_id = split_id
            yield pa.record_batch({"record": pa.array(records, pa.binary())})
        yield pa.record_batch(
            {"record": pa.array(_assemble_record(buffer, missing_bytes), pa.binary())}
        )

    fragments = spark.read.text(path, lineSep=(BLANK_LINE + _RECORD_START).decode())
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return fragments.select(
        split_id.alias("split"), col("value").cast("binary").alias("piece")
    ).mapInArrow(reassemble_records, "record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each non-null ``record`` to a new directory, with one WARC file per task."""
    unterminated = substring("record", 1, octet_length("record") - len(BLANK_LINE))
    writer = (
        records.where(isnotnull("record")).select(unterminated.cast("string")).write
    )
    writer.text(path, compression, lineSep=BLANK_LINE.decode())


def _missing_bytes(fragment: bytes) -> int:
    try:
        record = parse_message(fragment, "WARC")
        return declared_length(record) + len(BLANK_LINE) - len(record.body)
    except MalformedRecordError:
        return 0


def _assemble_record(fragments: list[bytes], missing_bytes: int) -> list[bytes]:
    """Concatenate fragments into a single-record list, or return an empty list if there are none.

    The last record of a file still has its original terminator, so the duplicate is trimmed.
    """
    record = b"".join(fragments)
    return (
        [record[:missing_bytes] if missing_bytes == -len(BLANK_LINE) else record]
        if fragments
        else []
    )


def _derive_from_response(raw: bytes | None) -> list[dict]:
    try:
        source = parse_record(raw or b"")
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    headers = source.by_name()
    if headers.get("warc-type") != "response":
        return []
    if not headers.get("warc-record-id"):
        return [{"problem": "no WARC-Record-ID"}]

    response = Message("", [], source.body)
    page = None
    error = None
    try:
        response = parse_message(source.body, "HTTP")
        page = _extract_page(response)
    except MalformedRecordError as exc:
        error = str(exc)
    block_digest = headers.get("warc-block-digest")
    payload_digest = headers.get("warc-payload-digest")
    digest_checks = {
        digest_matches(block_digest, source.body),
        digest_matches(payload_digest, response.body),
    } - {None}
    provenance = {
        "refers_to": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(response.body),
        "source_intact": all(digest_checks) if digest_checks else None,
        "problem": error,
    }

    envelope = {
        "WARC-Header-Metadata": {
            "Version": source.first_line,
            "Headers": source.fields,
        },
        "HTTP-Response-Metadata": {
            "Status-Line": response.first_line,
            "Headers": response.fields,
        },
        "Payload-Length": len(response.body),
    }
    conversions = []
    if page:
        conversions = [
            _build_record(
                "conversion", "text/plain; charset=utf-8", page.text, provenance
            )
        ]
        envelope["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
        envelope["Conversion-Record-ID"] = conversions[0]["record_id"]
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    return [
        _build_record("metadata", "application/json", metadata_json, provenance),
        *conversions,
    ]


def _extract_page(response: Message) -> Page | None:
    """Extract the content of an HTML or plain-text response; return ``None`` for other types.

    If Content-Type is missing, a body that starts with ``<`` is treated as HTML.
    """
    media_type = (
        response.by_name().get("content-type", "").partition(";")[0].strip().lower()
    )
    if (
        media_type in _HTML_TYPES
        or not media_type
        and response.body.lstrip().startswith(b"<")
    ):
        return parse_page(decode_body(response))
    return Page(decode_body(response)) if media_type == "text/plain" else None


def _build_record(
    warc_type: str, content_type: str, content: str, provenance: dict
) -> dict:
    block = content.encode(errors="replace")
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + provenance['refers_to']).urn}>"
    )
    block_digest = digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Date": provenance["date"],
        "WARC-Block-Digest": block_digest,
        "WARC-Source-Block-Digest": provenance["source_block_digest"],
        "WARC-Source-Payload-Digest": provenance["source_payload_digest"],
        "Content-Type": content_type,
    }
    record = format_record(headers, block)
    return {
        **provenance,
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }
