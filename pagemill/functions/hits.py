"""Field rules that turn one search hit (a VARIANT) into a typed record.

The rules follow the source job exactly:

* ``d`` is the first element of the hit's ``data`` array;
* ``item_id`` and ``title`` come from ``d`` with nulls kept;
* an absent ``description`` key becomes ``MISSING DESCRIPTION`` while an
  explicit null or empty string is kept;
* ``date_created`` is ``y-M-dTh:m:sZ`` with or without leading zeros, T and Z
  in either case, read as a UTC instant whatever the session zone;
* ``image_href`` is the href of the first link whose ``render`` is exactly
  ``image``; links without ``render`` are passed over and URLs are never
  validated;
* the file name is the text after the last ``/`` and the extension is ``.``
  plus the text after the last ``.`` of the whole URL, case kept.

A hit that breaks a rule is malformed; :func:`with_parsed_hit` names the
first broken rule so it can be quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Description given to a hit whose first data element has no description key.
MISSING_DESCRIPTION = "MISSING DESCRIPTION"

# Quarantine reasons, in the order the checks apply.
NO_DATA = "no_data"
NO_ITEM_ID_KEY = "no_item_id_key"
NO_TITLE_KEY = "no_title_key"
NO_DATE_KEY = "no_date_key"
BAD_DATE = "bad_date"
NO_LINKS = "no_links"
NO_IMAGE_LINK = "no_image_link"
NULL_HREF = "null_href"

# Accepted date text: four-digit year, month 1-12, day 1-31 (optionally
# blank-padded), hour 0-23, minute and second 0-59, each with or without a
# leading zero, literal T and Z in either case.
DATE_PATTERN = (
    r"^(\d{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])"
    r"[Tt](2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)[Zz]\z"
)


def _get(value: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when the key is absent, a variant
    null when the key holds JSON null."""
    return F.try_variant_get(value, path, "variant")


def _string(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "string")


def has_key(obj: Column, key: str) -> Column:
    return _get(obj, f"$.{key}").isNotNull()


def date_parts(text: Column) -> Column:
    """The six numbers of an accepted date text as strings, null otherwise."""
    return F.when(text.rlike(DATE_PATTERN), F.split(F.translate(text, "Tt:Zz", "-----"), "-"))


def date_from_parts(parts: Column) -> Column:
    """UTC instant from :func:`date_parts`, null for impossible dates.

    The calendar fields are validated as a zone-less timestamp and the
    instant is then counted from the epoch in UTC, so neither the session
    zone nor a per-row zone lookup is involved."""
    year, month, day, hour, minute, second = [F.trim(F.get(parts, i)).cast("int") for i in range(6)]
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    seconds = (F.unix_date(F.to_date(local)).cast("bigint") * 86400
               + hour * 3600 + minute * 60 + second)
    return F.when(local.isNotNull() & (year >= 1), F.timestamp_seconds(seconds))


def parse_date(text: Column) -> Column:
    """UTC instant for an accepted date text, null otherwise (bad or impossible)."""
    return date_from_parts(date_parts(text))


def file_name(href: Column) -> Column:
    return F.substring_index(href, "/", -1)


def file_extension(href: Column) -> Column:
    return F.concat(F.lit("."), F.substring_index(href, ".", -1))


PARSED_FIELDS = ["item_id", "title", "description", "date_created", "image_href",
                 "original_image_file_name", "image_file_extension"]


def with_parsed_hit(df: DataFrame, item: str = "item", keep_item: bool = False) -> DataFrame:
    """Add the parsed hit of the VARIANT column ``item``: ``reason`` (first
    broken rule, null when well formed), ``string_item_id``,
    ``has_description`` and the seven parsed columns.

    The rules run as successive projections over exploded hits, so every
    shared piece (data array, first data element, image links, date text)
    is computed once per hit and the whole chain is code-generated."""
    def get(c, path: str, kind: str) -> Column:
        return F.try_variant_get(c, path, kind)

    staged = (df
              .withColumns({"_data": get(F.col(item), "$.data", "array<variant>"),
                            "_links": get(F.col(item), "$.links", "array<variant>")})
              .withColumns({"_d0": F.get("_data", 0),
                            "_imgs": F.filter("_links", lambda l: get(l, "$.render", "string") == F.lit("image"))})
              .withColumns({"_date_text": get(F.col("_d0"), "$.date_created", "string"),
                            "_href": get(F.get("_imgs", 0), "$.href", "string"),
                            "_lacks_href": F.exists("_imgs", lambda l: get(l, "$.href", "variant").isNull()),
                            "_id": get(F.col("_d0"), "$.item_id", "variant"),
                            "_has_description": get(F.col("_d0"), "$.description", "variant").isNotNull()})
              .withColumn("_date", parse_date(F.col("_date_text"))))
    d0 = F.col("_d0")
    reason = (
        F.when(~(F.col("_data").isNotNull() & (F.size("_data") >= 1)), F.lit(NO_DATA))
        .when(F.col("_id").isNull(), F.lit(NO_ITEM_ID_KEY))
        .when(~has_key(d0, "title"), F.lit(NO_TITLE_KEY))
        .when(~has_key(d0, "date_created"), F.lit(NO_DATE_KEY))
        .when(F.col("_date").isNull(), F.lit(BAD_DATE))
        .when(F.col("_links").isNull(), F.lit(NO_LINKS))
        .when(F.size("_imgs") < 1, F.lit(NO_IMAGE_LINK))
        .when(F.col("_lacks_href") | F.col("_href").isNull(), F.lit(NULL_HREF)))
    description = F.when(F.col("_has_description"), _string(d0, "$.description")).otherwise(
        F.lit(MISSING_DESCRIPTION))
    href = F.col("_href")
    parsed = staged.withColumns({
        "reason": reason,
        "string_item_id": F.when(F.schema_of_variant("_id") == F.lit("STRING"), _string(F.col("_id"))),
        "has_description": F.col("_has_description"),
        "item_id": _string(d0, "$.item_id"),
        "title": _string(d0, "$.title"),
        "description": description,
        "date_created": F.col("_date"),
        "image_href": href,
        "original_image_file_name": file_name(href),
        "image_file_extension": file_extension(href),
    })
    temp = ["_data", "_links", "_d0", "_imgs", "_date_text", "_href", "_lacks_href", "_id", "_has_description",
            "_date"]
    return parsed.drop(*temp, *([] if keep_item else [item]))
