"""Map logical paths to stored paths for files restored from a lines table. Other stages keep their file names.

The two paths are almost always identical. There are two exceptions, both marked by ``@@``:

* A large text file is stored in parts, so no single task has to write or decompress all of it. The first part keeps
  the file name. A part starting at line 100001 is named ``flights.csv@@line-100001``, with ``.gz`` appended again if
  the file is compressed. Each continuation part begins with a placeholder line, since CSV readers expect a header.
* Names that Spark would treat as hidden or mistake for compressed, or that Hadoop doesn't support, are escaped. This
  also prevents path traversal out of the stage with ``..``.
"""

from __future__ import annotations

import re

from tarnhouse.functions.sql_text import SqlFunction

CONTINUATION_HEADER = b"continued\n"

_PART_SUFFIX_PATTERN = r"r'@@line-(-?\d+)(?:\.gz)?\z'"
# Extensions that make Spark decompress or skip a file.
_RESERVED_EXTENSIONS = "gz|gzip|bz2|zst|zstd|lz4|snappy|deflate|_COPYING_"
# Where to insert the ``@@-`` escape marker, which decodes to an empty string: before an empty or hidden name,
# between two at signs, and after the dot of any reserved extension except ``.gz``.
_ESCAPE_POSITION_PATTERN = re.compile(
    rf"(?<![^/])(?=[._/]|\Z)|(?<=@)(?=@)|(?<=\.)(?!gz\Z)(?=(?i:{_RESERVED_EXTENSIONS})\Z)"
)


def stored_path(file_path: str, first_line: int = 1) -> str:
    """Return the stored path of the file part that starts at ``first_line``."""
    escaped = _ESCAPE_POSITION_PATTERN.sub("@@-", file_path).replace(":", "@@colon")
    if first_line == 1:
        return escaped
    return f"{escaped}@@line-{first_line}{'.gz' if file_path.endswith('.gz') else ''}"


@SqlFunction
def file_path_of(stored: str) -> str:
    """Convert a stored path back to its logical file path."""
    decoded = f"replace(replace(regexp_replace({stored}, {_PART_SUFFIX_PATTERN}, ''), '@@colon', ':'), '@@-', '')"
    return f"if(contains({stored}, '@@'), {decoded}, {stored})"


@SqlFunction
def continues_at(stored: str) -> str:
    """Return the starting line number of a continuation part, or null for an unsplit file or a first part."""
    return f"CAST(nullif(regexp_extract({stored}, {_PART_SUFFIX_PATTERN}, 1), '') AS BIGINT)"


@SqlFunction
def unescaped(uri: str) -> str:
    """Percent-decode a path or file name from Spark's ``_metadata`` column."""
    return f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
