"""Pure Python reference implementations for results that cannot be expressed in SQL."""

import gzip
import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words(text):
    return [word for word in re.split("[ \t\n\r\f]", text or "") if word]


def count_words(texts):
    return Counter(word for text in texts for word in words(text))


def folder_lines(data_dir):
    """Yield the file name and text of every line in the non-hidden files of ``text_files``."""
    for file in read_rows(data_dir, "text_files"):
        name, content = file["file_name"], file["content"]
        if not name.startswith(("_", ".")):
            content = gzip.decompress(content) if name.endswith(".gz") else content
            for line in content.removeprefix(b"\xef\xbb\xbf").splitlines():
                yield name, line.decode(errors="replace")


def radical_inverse(index, base):
    """Return the radical inverse of ``index`` in the given base as an exact fraction."""
    if index == 0:
        return Fraction(0)
    return (index % base + radical_inverse(index // base, base)) / base
