"""Strict parsing of text from external services. Invalid input returns null and never fails a job."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions import ColumnOrName, as_column

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:"|u0022|\\)'

# ISO 8601 timestamps with a UTC offset, in extended (with separators) and basic (without) format.
ISO_EXTENDED = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
ISO_BASIC_PREFIX = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"


def json_fields(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object with the given schema. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema, STRICT_JSON)


def json_document(text: ColumnOrName, schema: str) -> Column:
    """Parse text that is exactly one complete JSON object matching the schema; otherwise return null.

    `from_json` stops at the object's closing brace and ignores trailing content. To detect it, the text is parsed as
    the middle of a three-element array, between two sentinels. They hold the text's own hash, so it cannot forge them.
    """

    def parse_with_sentinels(text_hash: Column) -> Column:
        sentinel = F.concat(F.lit('{"_seal":"'), text_hash, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"documents":['),
            F.concat_ws(",", sentinel, text, sentinel),
            F.lit("]}"),
        )
        parsed = json_fields(
            wrapped,
            f"documents array<struct<{schema}, _seal string>>, _malformed string",
        )

        def extract_document(wrapper: Column) -> Column:
            hashes = wrapper["documents"]["_seal"]
            has_sentinels = (
                (F.size(hashes) == 3)
                & (F.get(hashes, 0) == text_hash)
                & (F.get(hashes, 2) == text_hash)
            )
            return F.when(
                has_sentinels & wrapper["_malformed"].isNull(),
                F.get(wrapper["documents"], 1),
            )

        return _evaluate_once(parsed, extract_document)

    return _evaluate_once(F.sha1(text), parse_with_sentinels)


def json_objects(
    elements: ColumnOrName, text: ColumnOrName, key: str, schema: str
) -> Column:
    """Parse each element of a JSON array with the given schema. Elements that are not objects become null.

    `elements` is the array at `key` in the document `text`, read as `array<string>`. In that form, a string containing
    encoded JSON looks like an object. However, all its quotes were escaped in the source, so it has none left once the
    escape sequences are masked.
    """
    masked = F.when(
        as_column(text).contains("\\"),
        F.regexp_replace(text, ESCAPED_QUOTE_OR_BACKSLASH, "_"),
    )

    def parse(element: Column, masked_element: Column) -> Column:
        return json_fields(
            F.when(F.coalesce(masked_element, element).contains('"'), element), schema
        )

    return F.zip_with(
        elements,
        F.coalesce(json_fields(masked, f"{key} array<string>")[key], F.array()),
        parse,
    )


def numbers_as_text(text: ColumnOrName) -> Column:
    """Quote the numbers in JSON text so that reading them as strings preserves their original formatting."""
    return F.regexp_replace(
        text,
        rf'\G((?:{JSON_STRING}|[^"0-9-]++)*+)({JSON_NUMBER})(?=\s*+[,}}\]])',
        '$1"$2"',
    )


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. A value without a UTC offset is ambiguous and returns null."""
    extended = F.regexp_replace(as_column(text), ISO_BASIC_PREFIX, "$1-$2-$3T$4:$5:$6")
    with_seconds = F.regexp_replace(extended, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        extended.rlike(ISO_EXTENDED),
        F.translate(with_seconds, ",", ".").try_cast("timestamp_ltz"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable so that Catalyst does not recompute it for each reference in `func`."""
    return F.get(F.transform(F.array(value), func), 0)
