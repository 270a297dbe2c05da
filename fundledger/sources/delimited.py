"""Headed delimited feed files, written as UTF-8 and read as Latin-1.

Exports arrive as CSV files whose delimiter varies by file (comma,
semicolon or tab) and that sometimes start with a byte-order mark. The
reader:

1. lists the files without reading them (``binaryFile`` without its
   content column) and sniffs each file's delimiter from its header line,
   however long, in parallel, one small read per file;
2. looks for files with line breaks inside quoted values: only these have lines
   with an odd number of quotes. They are read by one task each, all others in
   splits;
3. reads each group of files that share a delimiter and a header line
   with Spark's CSV source as Latin-1, every column as text, and lines the
   groups up by column name;
4. repairs names and values (UTF-8 read as Latin-1, see
   :func:`fundledger.functions.parsing.repair_mojibake`);
5. numbers each file's rows in file order (header = line 1) from the scan
   order, with the range-partitioned positions operator, so a large file
   is numbered by many tasks.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.functions.parsing import repair_mojibake, trim_unicode
from fundledger.operators.ordering import positions

DELIMITERS = [",", ";", "\t", "|"]
SNIFF_BYTES = 65536


def _header_line(stream) -> str:
    """The first line, up to a line break outside quotes."""
    head = b""
    while chunk := stream.read(SNIFF_BYTES):
        head += chunk
        end = head.find(b"\n")
        while end >= 0 and head.count(b'"', 0, end) % 2:
            end = head.find(b"\n", end + 1)
        if end >= 0:
            return head[:end].decode("latin-1").rstrip("\r")
    return head.decode("latin-1")


def _sniff_partition(batches):
    import pyarrow.fs as pafs
    for batch in batches:
        out = []
        for path in batch["path"]:
            fs, inner = pafs.FileSystem.from_uri(quote(path, safe=":/"))
            with fs.open_input_stream(inner) as stream:
                line = _header_line(stream)
            counts = {d: line.count(d) for d in DELIMITERS}
            out.append((max(DELIMITERS, key=lambda d: (counts[d], -DELIMITERS.index(d))),
                        line))
        yield pd.DataFrame({"path": batch["path"], "delimiter": [d for d, _ in out],
                            "header": [h for _, h in out]})


def sniff_delimiters(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """``(path, delimiter, header)`` for every file in ``folder`` matching
    ``pattern``; ``header`` is the raw header line."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .load(folder).select("path"))
    return files.mapInPandas(_sniff_partition, "path string, delimiter string, header string")


def _plain_path(path: str) -> str:
    """A path without what Spark's sources write differently: slashes and escapes."""
    scheme, colon, rest = path.partition(":")
    return f"{scheme}{colon}/{unquote(rest).lstrip('/')}"


def _with_quoted_breaks(spark: SparkSession, folder: str, pattern: str) -> set[str]:
    """Paths of the files that have a line break inside a quoted value."""
    lines = spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
    odd = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = lines.filter(odd % 2 == 1).select("_metadata.file_path").distinct().collect()
    return {row["file_path"] for row in found}


def repair_name(name: str) -> str:
    """A header name read as Latin-1: repaired, byte-order mark and spaces
    removed."""
    try:
        fixed = name.encode("latin-1").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        fixed = name
    return fixed.replace("\ufeff", "").strip()


def read_delimited_feed(spark: SparkSession, folder: str, pattern: str = "*",
                        encoding: str = "ISO-8859-1", sep: str | None = None,
                        null_tokens: tuple[str, ...] = (), repair: bool = True) -> DataFrame:
    """Every row of the feed files in ``folder``, all columns as text, with
    ``src_file`` (the file name) and ``line_no`` (header is 1).

    ``sep`` fixes the delimiter; by default each file's is sniffed. Values
    are repaired (UTF-8 read as Latin-1) unless ``repair`` is false; empty
    text and any of ``null_tokens`` (compared after trimming, such as
    ``NA`` or ``null``) read as NULL.
    """
    sniffed = sniff_delimiters(spark, folder, pattern).withColumn("header", F.sha2("header", 256)).collect()
    broken = {_plain_path(path) for path in _with_quoted_breaks(spark, folder, pattern)}
    groups: dict[tuple[str, str, bool], list[str]] = {}
    for row in sniffed:
        key = (sep or row["delimiter"], row["header"], _plain_path(row["path"]) in broken)
        groups.setdefault(key, []).append(row["path"])
    parts = []
    for (delim, _, multi_line), paths in sorted(groups.items()):
        raw = (spark.read.option("header", True).option("sep", delim).option("multiLine", multi_line)
               .option("encoding", encoding).option("quote", '"').option("escape", '"')
               .option("inferSchema", False).option("mode", "PERMISSIVE")
               .csv(paths))
        names = [repair_name(c) if repair else c.replace("\ufeff", "").strip()
                 for c in raw.columns]
        scanned = raw.select(
            *[F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, names)],
            # Spark gives the name as part of a URI.
            F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("src_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_scan"))
        parts.append(scanned)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    ranked = positions(rows, ["_block", "_scan"], "_pos", groups=["src_file"])
    text_cols = [c for c in rows.columns if c not in ("src_file", "_block", "_scan")]
    tokens = list(null_tokens)

    def value(c: str) -> F.Column:
        v = repair_mojibake(c) if repair else F.col(c)
        keep = v != ""
        if tokens:
            keep = keep & ~trim_unicode(v).isin(tokens)
        return F.when(keep, v)

    return ranked.select("src_file", *[value(c).alias(c) for c in text_cols],
                         (F.col("_pos") + 1).alias("line_no"))
