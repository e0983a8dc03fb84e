"""WARC archives with an index: every record can be read by its byte range alone.

Tasks write archive files side by side and return an index row per record. File names
are unique to each attempt and only the index of finished tasks is kept, so a task that
runs again leaves at most an archive that nothing refers to. Selected records are read in
the order in which they lie, with neighbouring byte ranges joined into one read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.llm.rows import shuffle_partitions, stored

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
#: Byte ranges up to this far apart are read in one go, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One gzip member holding a WARC record, and the payload's SHA-1 in hex."""
    digest = hashlib.sha1(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush(), digest.hexdigest()


def parse(member: bytes) -> tuple[int, str, str, int | None, bytes | None]:
    """Page id, url, type, page referred to and payload of a record's gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    number = {k: int(fields[k][len("<urn:page:"):-1]) for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    revisit = fields["WARC-Type"] == "revisit"
    return (number["WARC-Record-ID"], fields["WARC-Target-URI"], fields["WARC-Type"],
            number.get("WARC-Refers-To"), None if revisit else block.partition(b"\r\n\r\n")[2])


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload is stored with another page.

    Of equal payloads the page with the largest id keeps the payload. Only digests are
    exchanged, never payloads.
    """
    digests = pages.filter(F.length("payload") >= REVISIT_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    keepers = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").drop("n"))
    return digests.join(keepers, "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct()


def write(pages: DataFrame, archive_dir: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the stored index.

    The payload is the html in UTF-8; a null one is empty. ``archive_dir`` is a folder that
    all executors reach, on any store that PyArrow knows by its URI. An empty table gives
    an empty index.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    repeats = stored(repeated_payloads(pages), f"{archive_dir}/repeats")

    def archive(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(archive_dir)
        store.create_dir(f"{root}/archives")
        out, name, offset = None, "", 0
        for part in parts:
            rows = []
            for page_id, url, payload, target in part.itertuples(index=False):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                target = None if pd.isna(target) else int(target)
                member, digest = record(page_id, url, payload, target, date)
                out.write(member)
                rows.append((page_id, url, "response" if target is None else "revisit", digest, name, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "digest", "file", "offset", "length"])
        if out is not None:
            out.close()

    index = pages.join(repeats, "page_id", "left").select("page_id", "url", "payload", "refers_to")
    return stored(index.mapInPandas(archive, INDEX), f"{archive_dir}/index")


def read(index: DataFrame, archive_dir: str) -> DataFrame:
    """The records that the rows of ``index`` point to; revisits have a null payload."""
    def ranges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = FileSystem.from_uri(archive_dir)
        for part in parts:
            gap = part["offset"] - (part["offset"] + part["length"]).shift(fill_value=0)
            far = (part["file"] != part["file"].shift()) | (gap < 0) | (gap > GAP_BYTES)
            within = part["length"].groupby(far.cumsum()).cumsum() // READ_BYTES
            for _, near in part.groupby([far.cumsum(), within], sort=False):
                start, end = int(near["offset"].iloc[0]), int((near["offset"] + near["length"]).max())
                with store.open_input_file(f"{root}/{near['file'].iloc[0]}") as file:
                    data = file.read_at(end - start, start)
                found = [parse(data[a - start:a - start + n]) for a, n in zip(near["offset"], near["length"])]
                found = pd.DataFrame(found, columns=["page_id", "url", "record_type", "refers_to", "payload"])
                yield found.astype({"refers_to": "Int64"})

    # A fixed number of tasks: index rows are small, but the reads behind them are not.
    return (index.repartitionByRange(shuffle_partitions(index.sparkSession), "file", "offset")
            .sortWithinPartitions("file", "offset").select("file", "offset", "length")
            .mapInPandas(ranges, RECORDS))


def round_trip(pages: DataFrame, archive_dir: str) -> DataFrame:
    """Archive the pages, read every record back, and measure the payloads that were read.

    Revisits take the size and digest of the response that they refer to. Ids tell pages apart;
    a repeated row is archived as often as it occurs, and each time has its row in the result.
    """
    found = stored(read(write(pages, archive_dir), archive_dir).select(
        "page_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")), f"{archive_dir}/read")
    responses = found.filter("refers_to is null")
    targets = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    revisits = found.filter("refers_to is not null").drop("payload_bytes", "payload_digest")
    return responses.unionByName(revisits.join(targets, "refers_to"))
