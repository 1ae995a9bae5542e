"""Read and write folders of raw text files."""

import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

from tallymill.sources import folders

BYTE_ORDER_MARK = "\ufeff"

# Without these options, Spark would read hidden files whose names contain "=", and would skip
# corrupt or missing files if the session is configured to ignore them.
TEXT_OPTIONS = {
    "pathGlobFilter": "[!_.]*",
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# Glob patterns for the extensions, other than ".gz", from which Spark infers a compression codec.
CODEC_SUFFIXES = (
    ".G[zZ]",
    ".gZ",
    ".[gG][zZ][iI][pP]",
    ".[bB][zZ]2",
    ".[dD][eE][fF][lL][aA][tT][eE]",
    ".[lL][zZ]4",
    ".[sS][nN][aA][pP][pP][yY]",
    ".[zZ][sS][tT]",
    ".[zZ][sS][tT][dD]",
)

# Hadoop's suffix for in-progress uploads, which Spark silently skips.
UPLOAD_SUFFIX = "._COPYING_"

# Appended to file names escaped by ``unpack_files``, in which "%" and ":" are percent-encoded.
ESCAPE_SUFFIX = ".%esc"


def text_scan(spark: SparkSession, path: str, other_codecs: bool = False) -> DataFrame:
    """Read a file, or a folder recursively, as one ``file_name, line_text`` row per line.

    Names starting with ``_`` or ``.`` are skipped, and ``.gz`` files are read as gzip. Lines
    end at LF, CR or CRLF. A leading byte order mark is dropped, and malformed UTF-8 becomes U+FFFD.

    Fails on a missing path, an unreadable file, or a file whose name would make Spark skip it or
    use a different codec. Set ``other_codecs`` to trust extensions such as ``.bz2`` and ``.zst``.
    Files written by ``unpack_files`` always pass the name check.
    """
    lines = spark.read.options(**TEXT_OPTIONS).text(path)
    reject_unsupported_suffixes(
        spark, path, [UPLOAD_SUFFIX, *(() if other_codecs else CODEC_SUFFIXES)]
    )
    return decode_lines(lines)


def reject_unsupported_suffixes(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> None:
    """Raise an error naming a visible file with one of ``suffixes``, to prevent silent data loss."""
    if unsupported_file := folders.find_visible_file(
        spark, path, "*{" + ",".join(suffixes) + "}"
    ):
        raise ValueError(
            f"{unsupported_file} would not be read as plain text because of its name"
        )


def decode_lines(raw_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's batch or streaming text source to ``file_name, line_text``."""
    file_name = unescape_file_name(_percent_decode(col("_metadata.file_name")))
    return raw_df.select(
        file_name.alias("file_name"), make_valid_utf8("value").alias("line_text")
    )


def unescape_file_name(file_name: Column) -> Column:
    """Restore a file name escaped by ``unpack_files``, leaving other names unchanged."""
    suffix_pattern = rf"\Q{ESCAPE_SUFFIX}\E(\.gz)?\z"
    unescaped_name = _percent_decode(regexp_replace(file_name, suffix_pattern, ""))
    return coalesce(when(file_name.rlike(suffix_pattern), unescaped_name), file_name)


def write_text(df: DataFrame, path: str, text_col: str = "line_text") -> None:
    """Write a column's non-null values as plain text whose words round-trip through ``text_scan``.

    Values starting with U+FEFF get a leading space, so it is not stripped as a BOM on read.
    """
    value = col(text_col)
    padded_value = concat(
        when(value.startswith(BYTE_ORDER_MARK), " ").otherwise(""), value
    )
    with folders.publishing(df.sparkSession, path) as staging_path:
        df.filter(value.isNotNull()).select(padded_value.alias("value")).write.text(
            staging_path
        )


def unpack_files(
    files: DataFrame, folder: str, staging_folder: str | None = None
) -> None:
    """Write each ``file_name, content`` row as a file in a shared folder, from the executors.

    Each file is staged and renamed once complete, so the folder can be watched during the write
    and task retries are idempotent. Names that Spark would misinterpret are escaped, and
    ``text_scan`` restores them. A failed task may leave a hidden staging file in ``folder``, or
    in ``staging_folder`` if given, which must be on the same file system.
    """
    spark = files.sparkSession
    paths = folder, staging_folder or folder
    for path in paths:
        folders.make_folder(spark, path)
    uri, staging_uri = (folders.to_arrow_uri(spark, path) for path in paths)

    def escape_file_name(name):
        unsafe_suffixes = (
            *CODEC_SUFFIXES,
            UPLOAD_SUFFIX,
            ESCAPE_SUFFIX,
            f"{ESCAPE_SUFFIX}.gz",
            ":*",
        )
        if not any(fnmatchcase(name, f"*{suffix}") for suffix in unsafe_suffixes):
            return name
        codec_suffix = ".gz" if name.endswith(".gz") else ""
        return (
            name.replace("%", "%25").replace(":", "%3A") + ESCAPE_SUFFIX + codec_suffix
        )

    def write_files(rows):
        from pyarrow.fs import FileSystem

        filesystem, root = FileSystem.from_uri(uri)
        _, staging_root = FileSystem.from_uri(staging_uri)
        for name, content in rows:
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"not a plain file name: {name!r}")
            staging_path = f"{staging_root}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(content)
            filesystem.move(staging_path, f"{root}/{escape_file_name(name)}")

    files.select("file_name", "content").foreachPartition(write_files)


def _percent_decode(name: Column) -> Column:
    # As in a URI path, "+" is a literal plus sign rather than an encoded space.
    return try_url_decode(replace(name, lit("+"), lit("%2B")))
