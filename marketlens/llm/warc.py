"""Derive metadata (WAT) and plain text (WET) records from WARC response records."""

import json
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode
from pyspark.sql.pandas.types import from_arrow_type

from marketlens.llm import documents, html_text, warc_records
from marketlens.llm.warc_records import Message

_TEXT_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "warc_date",
    "source_digest",
)
_DERIVED_RECORD_TYPE = pa.struct(
    dict.fromkeys(_TEXT_FIELDS, pa.string())
    | {"digest_ok": pa.bool_(), "problem": pa.string(), "record": pa.binary()}
)
_STATUS_FIELDS = ("Version", "Status", "Reason")
_RECORDS_PER_BATCH = 256


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, ``position`` and ``record``.

    Spark loads each file in full in a single task, so files must stay well under 2 GB.
    """
    record_type = pa.struct(
        {"path": pa.string(), "position": pa.int64(), "record": pa.binary()}
    )

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            (file_path.as_py(), position, record)
            for batch in batches
            for file_path, content in zip(batch["path"], batch["content"])
            for position, record in enumerate(
                warc_records.split_archive(content.as_py())
            )
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, record_type))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_into_records, from_arrow_type(record_type))


def write_archives(records: DataFrame, path: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned by ``warc_type``."""
    # Strip each record's final CRLF, because the text writer appends it as the line separator.
    values = records.where("record IS NOT NULL").selectExpr(
        "warc_type", "string(substring(record, 1, length(record) - 2)) AS value"
    )
    values.write.partitionBy("warc_type").text(path, compression="gzip", lineSep="\r\n")


def derive_records(
    records: DataFrame, max_payload_bytes: int | None = None
) -> DataFrame:
    """Derive a metadata and a conversion record from each response in binary column ``record``.

    Both reference the response's id, URI and date, and the conversion also references the metadata
    record. Their ids are deterministic, so reruns and duplicate rows produce identical bytes. The
    metadata is JSON with all WARC and HTTP headers, digests, the title and the links; the
    conversion is the full visible text. ``digest_ok`` says whether the declared digests match.

    Other record types produce no rows, and non-text payloads produce no conversion. A null or
    corrupt record produces one row with only ``problem`` set; an undecodable payload produces its
    metadata row with ``problem`` set. Other columns pass through unless an output has the same
    name. Empty input gives an empty result. Payloads are read fully into memory. To guard against
    decompression bombs, set ``max_payload_bytes``: a payload that decompresses beyond that limit
    is treated as undecodable.
    """

    @arrow_udf(from_arrow_type(pa.list_(_DERIVED_RECORD_TYPE)))
    def derive(contents: pa.Array) -> pa.Array:
        derived = (
            _derive_from_response(content.as_py() or b"", max_payload_bytes)
            for content in contents
        )
        chunks = batched(derived, _RECORDS_PER_BATCH)
        return pa.concat_arrays(
            [pa.array(chunk, pa.list_(_DERIVED_RECORD_TYPE)) for chunk in chunks]
        )

    wrapped = records.selectExpr("struct(*) AS row", "binary(record) AS record")
    return documents.unwrap_with_fields(wrapped, explode(derive("record")))


def _derive_from_response(content: bytes, max_payload_bytes: int | None) -> list[dict]:
    try:
        source = warc_records.parse_record(content)
    except ValueError as error:
        return [{"problem": str(error)}]
    if source.get("WARC-Type") != "response":
        return []

    if source.body.startswith(b"HTTP/"):
        response = warc_records.parse_message(source.body)
    else:
        response = Message(
            "", {"Content-Type": source.get("Content-Type") or ""}, source.body
        )
    declared_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        warc_records.matches_digest(source.body, source.get("WARC-Block-Digest")),
        warc_records.matches_digest(response.body, declared_digest),
    } - {None}
    provenance = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_digest": declared_digest or warc_records.digest(response.body),
        "digest_ok": all(digest_checks) if digest_checks else None,
    }
    try:
        page = _read_payload(response, max_payload_bytes)
    except ValueError as error:
        page, provenance["problem"] = None, str(error)

    envelope = json.dumps(
        _build_wat_envelope(source, response, provenance, page), ensure_ascii=False
    )
    metadata = _build_derived_record(
        "metadata", "application/json", envelope, provenance
    )
    if page is None:
        return [metadata]
    text_content_type = "text/plain; charset=utf-8"
    return [
        metadata,
        _build_derived_record(
            "conversion", text_content_type, page.text, provenance, metadata
        ),
    ]


def _read_payload(
    response: Message, max_bytes: int | None
) -> html_text.ParsedPage | None:
    content_type = (response.get("Content-Type") or "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    text = html_text.decode(
        warc_records.decode_payload(response, max_bytes), content_type
    )
    return (
        html_text.parse_html(text)
        if "html" in content_type
        else html_text.ParsedPage("", text, [], [])
    )


def _build_wat_envelope(
    source: Message,
    response: Message,
    provenance: dict,
    page: html_text.ParsedPage | None,
) -> dict:
    """Build the response's metadata in the WAT envelope format."""
    http_metadata = {
        "Response-Message": dict(
            zip(_STATUS_FIELDS, response.first_line.split(None, 2))
        ),
        "Headers": response.fields,
        "Entity-Length": len(response.body),
        "Entity-Digest": provenance["source_digest"],
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": payload_metadata,
    }
    return {"Envelope": envelope}


def _build_derived_record(
    warc_type: str,
    content_type: str,
    text: str,
    provenance: dict,
    concurrent_record: dict | None = None,
) -> dict:
    record_key = "{} {refers_to} {target_uri} {warc_date} {source_digest}".format(
        warc_type, **provenance
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    block = text.encode(errors="replace")
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["warc_date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Refers-To-Target-URI": provenance["target_uri"],
        "WARC-Refers-To-Date": provenance["warc_date"],
        "WARC-Concurrent-To": concurrent_record and concurrent_record["record_id"],
        "WARC-Block-Digest": warc_records.digest(block),
        "Content-Type": content_type,
    }
    record = warc_records.format_record(fields, block)
    return provenance | {
        "warc_type": warc_type,
        "record_id": record_id,
        "record": record,
    }
