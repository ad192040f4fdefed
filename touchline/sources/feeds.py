"""Landing-area sources: routing by name, text decoding, XML parsing, arrival order.

A delivery is one row of the landing table: ``file_id``, ``path``,
``modification_time``, ``length`` and the raw ``content``.  The same object can be
notified twice (identical path, time and bytes), and one name is reused by many
genuine deliveries, so identity is the row and arrival order is
``(modification_time, path, file_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arrays import n_items
from touchline.session import written
from touchline.sources.xml_schemas import ANY_SCHEMA, CORRUPT_COLUMN, FEED_SCHEMAS, XML_OPTIONS

SQUADS, RESULTS, F24 = "squads", "results", "f24"

#: File name patterns of the three feeds: suffixes for squads and results, and the
#: whole name for F24 with its game number.
SQUADS_SUFFIX = "-squads.xml"
RESULTS_SUFFIX = "-results.xml"
F24_NAME_PATTERN = r"^srml-f24-g([0-9]+)-events\.xml$"

#: Character sets of one byte a character, by their upper-cased names.
SINGLE_BYTE_CHARSETS = (
    *(f"ISO-8859-{n}" for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 15, 16)),
    *(f"WINDOWS-{n}" for n in range(1250, 1259)),
    "KOI8-R", "KOI8-U", "US-ASCII", "ASCII", "ISO8859-1", "ISO_8859-1", "LATIN1", "LATIN-1",
)
#: The characters U+0080 to U+00FF, and what the same bytes mean in each of those sets.
HIGH = bytes(range(128, 256))
HIGH_LETTERS = {name: HIGH.decode(name, "replace") for name in SINGLE_BYTE_CHARSETS}

#: Feed order inside one batch: dimensions first, then fixtures, then events.
FEED_ORDER = {SQUADS: 0, RESULTS: 1, F24: 2}

_DECLARED_CHARSET = r"""^(?:\x{EF}\x{BB}\x{BF}|\x{FE}\x{FF}|\x{FF}\x{FE})?<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']"""
#: First bytes of a text in two-byte units: a mark, or a zero byte beside ``<``.
_WIDE = {"big": r"^(?:\x{FE}\x{FF}|\x{00}<)", "little": r"^(?:\x{FF}\x{FE}|<\x{00})"}
#: Half of a character that needs two units, without its other half, and a last odd byte.
_BROKEN_UNIT = r"(?<!D[89AB].. )\bD[C-F].. |\bD[89AB].. (?!D[C-F])|\b..$"
#: What may stand before the root: white space, comments and processing instructions.
_PROLOG = r"(?s)^((?:\s++|<!--.*?-->|<\?.*?\?>)*+)"
_DECLARATION = r"^\x{FEFF}?(?:<\?xml\s[^>]*+>)?+"
_DOCTYPE = r"<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\]\s*+)?+>"
_ENTITY = r"""<!ENTITY\s+([^\s%"']+)\s+(?:"([^"]*)"|'([^']*)')\s*>"""
_NAME = r"[A-Za-z_:][A-Za-z0-9_.:-]*"


def file_name_of(path: Column) -> Column:
    """The path's last segment after the final ``/``."""
    return F.substring_index(path, "/", -1)


def feed_of(file_name: Column) -> Column:
    """``squads``, ``results`` or ``f24`` by file name, else null (case-sensitive)."""
    return (
        F.when(file_name.endswith(SQUADS_SUFFIX), F.lit(SQUADS))
        .when(file_name.endswith(RESULTS_SUFFIX), F.lit(RESULTS))
        .when(file_name.rlike(F24_NAME_PATTERN), F.lit(F24))
    )


def game_number_of(file_name: Column) -> Column:
    """The game number in an F24 file name, else null."""
    return F.when(
        file_name.rlike(F24_NAME_PATTERN),
        F.regexp_extract(file_name, F24_NAME_PATTERN, 1).try_cast("bigint"),
    )


def arrival_key() -> Column:
    """Sortable arrival position of a delivery."""
    return F.struct("modification_time", "path", "file_id")


def route(files: DataFrame) -> DataFrame:
    """Adds ``file_name`` and ``feed`` to landing rows."""
    name = file_name_of(F.col("path"))
    return files.withColumn("file_name", name).withColumn("feed", feed_of(name))


def feed_files(files: DataFrame, feed: str) -> DataFrame:
    """Landing rows of one feed.

    The suffix test is a plain ``endswith`` that Parquet can evaluate in the scan;
    the exact F24 name test follows it.
    """
    if feed == F24:
        pre = F.col("path").endswith("-events.xml") & F.col("path").contains("srml-f24-g")
    elif feed == SQUADS:
        pre = F.col("path").endswith(SQUADS_SUFFIX)
    else:
        pre = F.col("path").endswith(RESULTS_SUFFIX)
    return route(files.where(pre)).where(F.col("feed") == F.lit(feed))


def repeated_file_ids(files: DataFrame) -> DataFrame:
    """``file_id`` of every delivery that repeats an earlier one byte for byte.

    A repeat has the path, modification time and content of an earlier arrival.
    Only a narrow projection with a SHA-256 digest of the content is shuffled.
    """
    narrow = files.select(
        "file_id", "path", "modification_time", "length", F.sha2(F.col("content"), 256).alias("digest")
    )
    w = Window.partitionBy("path", "modification_time", "length", "digest").orderBy("file_id")
    return narrow.withColumn("n", F.row_number().over(w)).where(F.col("n") > 1).select("file_id")


def drop_repeats(files: DataFrame) -> DataFrame:
    """Landing rows without repeated notifications of an object already taken.

    The repeated ids are few and written out first, so the join is planned by their
    real size and the file contents stay where they are.
    """
    return files.join(written(repeated_file_ids(files), "repeats"), "file_id", "left_anti")


def _head(content: Column) -> Column:
    return F.decode(F.substring(content, 1, 1024), "ISO-8859-1")


def declared_charset(content: Column) -> Column:
    """Upper-cased encoding of a leading XML declaration, else ``UTF-8``."""
    found = F.regexp_extract(F.translate(_head(content), "\0", ""), _DECLARED_CHARSET, 1)
    return F.when(found == F.lit(""), F.lit("UTF-8")).otherwise(F.upper(found))


def _wide_text(content: Column, little: Column) -> Column:
    """Text of two-byte units; broken units become U+FFFD."""
    units = F.regexp_replace(F.hex(content), "(..)(..)", F.when(little, F.lit("$2$1 ")).otherwise(F.lit("$1$2 ")))
    mended = F.regexp_replace(F.regexp_replace(units, _BROKEN_UNIT, "FFFD "), "^FEFF | ", "")
    return F.decode(F.unhex(mended), "UTF-16BE")


def decode_text(content: Column, charset: Column) -> Column:
    """Content decoded in its charset; invalid byte sequences become U+FFFD.

    Content in two-byte units is known by its first bytes; content that only claims to be
    is read as UTF-8.  In a charset that is not known here the text is null.
    """
    letters = F.create_map(*[F.lit(x) for pair in HIGH_LETTERS.items() for x in pair])[charset]
    little = _head(content).rlike(_WIDE["little"])
    return (
        F.when(little | _head(content).rlike(_WIDE["big"]), _wide_text(content, little))
        .when(charset.isin("UTF-8", "UTF8") | charset.startswith("UTF-16"), F.make_valid_utf8(content.cast("string")))
        .otherwise(F.call_function("translate", F.decode(content, "ISO-8859-1"), F.lit(HIGH.decode("latin-1")), letters))
    )


def with_text(files: DataFrame) -> DataFrame:
    """Adds ``charset`` and the decoded ``text`` of each delivery."""
    return files.withColumn("charset", declared_charset(F.col("content"))).withColumn(
        "text", decode_text(F.col("content"), F.col("charset"))
    )


def _body(text: Column) -> Column:
    """The document without declaration and document type, whose own entities are put in."""
    plain = F.regexp_replace(text, _DECLARATION, "")
    body = F.regexp_replace(plain, _PROLOG + _DOCTYPE, "$1")
    # The last definition first, as it may use earlier ones.
    entities = F.reverse(F.regexp_extract_all(F.regexp_substr(plain, F.lit(_DOCTYPE)), F.lit(_ENTITY), F.lit(0)))
    part = lambda e, i: F.regexp_extract(e, _ENTITY, i)
    put_in = F.aggregate(
        entities, body, lambda t, e: F.replace(t, F.concat(F.lit("&"), part(e, 1), F.lit(";")), F.concat(part(e, 2), part(e, 3)))
    )
    return F.when(text.contains("<!ENTITY"), F.coalesce(put_in, body)).otherwise(body)


#: An element to put around a document, so that all that stands beside its root is read too.
_AROUND = "delivered-document"
#: The root element of all feeds.
ROOT = "Feed"


def parse(files: DataFrame, schema: str = ANY_SCHEMA, doc_col: str = "doc") -> DataFrame:
    """Parses each delivery's decoded text into ``doc``, flagging well-formedness.

    ``well_formed`` is false for an empty file and for text that is not one
    well-formed document.  White space, comments and processing instructions may
    follow the root.  The root's name is reported but not checked.
    """
    if "text" not in files.columns:
        files = with_text(files)
    # One pass reads the fields of a feed and whatever else stands at the top.
    top = f"{ROOT} ARRAY<STRUCT<{schema}>>, xs_any ARRAY<STRING>, _VALUE STRING, {CORRUPT_COLUMN} STRING"
    around = F.concat(F.lit(f"<{_AROUND}>"), _body(F.col("text")), F.lit(f"</{_AROUND}>"))
    read = F.from_xml(around, top, XML_OPTIONS | {"valueTag": "_VALUE", "wildcardColName": "xs_any"})
    # The generator keeps the optimizer from copying the parse into every later use.
    parsed = files.select("*", F.explode(F.array(read)).alias("_read"))
    feed, other = F.col(f"_read.{ROOT}"), F.col("_read.xs_any")
    ok = (
        (F.col("length") > 0) & F.col(f"_read.{CORRUPT_COLUMN}").isNull() & F.col("_read._VALUE").isNull()
        & (n_items(feed) + n_items(other) == 1)
    )
    other_name = F.regexp_extract(F.element_at(other, 1), _PROLOG + "<(" + _NAME + ")", 2)
    return parsed.select(
        *files.columns,
        F.when(n_items(feed) > 0, feed[0]).when(n_items(other) > 0, F.from_xml(other[0], schema, XML_OPTIONS)).alias(doc_col),
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
        F.when(ok, F.when(n_items(feed) > 0, F.lit(ROOT)).otherwise(other_name)).alias("root"),
    )


def parsed_feed(files: DataFrame, feed: str, skip_repeats: bool = True, schema: str | None = None) -> DataFrame:
    """Well-formed deliveries of one feed with the parsed ``doc``.

    ``schema`` narrows the parse to the fields a job needs; by default the feed's
    full read schema.
    """
    rows = feed_files(files, feed)
    if skip_repeats:
        rows = drop_repeats(rows)
    return parse(rows, schema or FEED_SCHEMAS[feed]).where(F.col("well_formed"))


def all_parsed_feed(files: DataFrame, feed: str, skip_repeats: bool = True) -> DataFrame:
    """Deliveries of one feed, parsed, well-formed or not."""
    rows = feed_files(files, feed)
    if skip_repeats:
        rows = drop_repeats(rows)
    return parse(rows, FEED_SCHEMAS[feed])
