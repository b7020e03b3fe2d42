"""URL rules: object URLs, search request URLs, hosts and key safety."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGES_FOLDER = "images"
RECORDS_FOLDER = "records"


def object_url(target_root: Column, item_id: Column, extension: Column) -> Column:
    """``{root}/images/{item_id}{extension}``, unescaped; null if any part is null."""
    return F.concat(target_root, F.lit(f"/{IMAGES_FOLDER}/"), item_id, extension)


def _parts(url: Column) -> Column:
    return F.split(url, "/", 4)


def object_url_valid(url: Column) -> Column:
    """An object URL splits at ``/`` into four parts whose first is exactly ``s3:``."""
    p = _parts(url)
    return F.coalesce((F.size(p) == 4) & (F.get(p, 0) == F.lit("s3:")), F.lit(False))


def object_bucket(url: Column) -> Column:
    return F.when(object_url_valid(url), F.get(_parts(url), 2))


def object_key(url: Column) -> Column:
    return F.when(object_url_valid(url), F.get(_parts(url), 3))


def form_encode(text: Column) -> Column:
    """Form-encode UTF-8 text: letters, digits and ``-_.~`` stay, a blank
    becomes ``+``, every other byte becomes ``%XX`` (upper-case hex)."""
    encoded = F.url_encode(text)
    # url_encode keeps '*' and escapes '~'; form encoding does the opposite.
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or the end;
    null for a URL without ``://``."""
    rest = F.substr(url, F.instr(url, "://") + F.lit(3))
    name = F.regexp_extract(rest, r"^([^/?]*)", 1)
    return F.when(F.instr(url, "://") > 0, F.lower(name))


def key_segment(key: Column, index: int) -> Column:
    """The ``index``-th (0-based) ``/``-separated segment of a key, null if absent."""
    return F.get(F.split(key, "/"), index)


def is_image_key(key: Column) -> Column:
    return F.coalesce(key_segment(key, 1) == F.lit(IMAGES_FOLDER), F.lit(False))


def key_prefix(key: Column) -> Column:
    """Text of a key before its first ``/``, or the whole key without one."""
    return F.substring_index(key, "/", 1)


UNSAFE_INVALID = "invalid"
UNSAFE_EMPTY = "empty"
UNSAFE_ABSOLUTE = "absolute"
UNSAFE_DOT_SEGMENT = "dot_segment"
UNSAFE_EMPTY_SEGMENT = "empty_segment"
UNSAFE_TRAILING_SLASH = "trailing_slash"
UNSAFE_CONTROL = "control"


def unsafe_key_reason(url: Column) -> Column:
    """Why an object URL's key cannot be a file path below a store root, or
    null when it can.  Blanks, ``?`` and non-ASCII text are safe."""
    key = object_key(url)
    segments = F.split(key, "/")
    return (
        F.when(~object_url_valid(url), F.lit(UNSAFE_INVALID))
        .when(key == F.lit(""), F.lit(UNSAFE_EMPTY))
        .when(key.startswith("/"), F.lit(UNSAFE_ABSOLUTE))
        .when(F.exists(segments, lambda s: s.isin(".", "..")), F.lit(UNSAFE_DOT_SEGMENT))
        .when(F.instr(key, "//") > 0, F.lit(UNSAFE_EMPTY_SEGMENT))
        .when(key.endswith("/"), F.lit(UNSAFE_TRAILING_SLASH))
        .when(key.rlike("[\\x00-\\x1f]"), F.lit(UNSAFE_CONTROL))
    )
