"""Detect credentials in text and link their related parts. Uses built-in Spark functions only.

A credential has up to three parts: an access identifier, a secret and an endpoint. *Base* patterns are specific enough
to be reported alone. *Weak* patterns, such as a user name or a host, are common and are reported only near a
complementary part: a secret near an identifier or an endpoint, or vice versa. The two parts must be in the same scope
(a paragraph or a configuration file section) and within a maximum character distance. A connection URL that contains
a password is split into all three parts.

Only offsets are shuffled, never text, and the reported spans do not include the secret values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.llm.frames import join_results, document_key, alias_columns
from voltrail.sources.workspace import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"


class Pattern(NamedTuple):
    """A detection rule. If `value_group` is set, a match is valid only if that group has at least `min_value` characters."""

    kind: str
    role: str
    is_base: bool
    regex: str
    value_group: int = 0
    min_value: int = 0


def assignment_regex(key_regex: str, value_regex: str) -> str:
    """Build a case-insensitive regex for a key-value assignment whose key is not preceded by a letter."""
    return rf"(?i)(?<![a-z])(?:{key_regex}){ASSIGNMENT_OPERATOR}{value_regex}"


# At least 32 base64 characters, including an uppercase letter and a digit.
RANDOM_KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]++={0,2}"

# Characters allowed in a URL user name and password (RFC 3986). Lookbehinds require their lengths to be bounded.
URL_USER = r"[\w.~%!$&*+,;=-]"
URL_PASSWORD = r"[\w.~%!$&*+,;=:-]"
AFTER_URL_USER = rf"(?<=:)(?<=://{URL_USER}{{0,256}}:)"
AFTER_URL_PASSWORD = rf"(?<=@)(?<=://{URL_USER}{{0,256}}:{URL_PASSWORD}{{1,256}}@)"

# List order breaks ties between matches with the same start offset.
PATTERNS = [
    Pattern(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_OPERATOR}({VALUE_CHAR}+)",
        2,
        6,
    ),
    Pattern("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", SECRET, True, r"[0-9a-f]{24,}"),
    Pattern(
        "weak_assign",
        SECRET,
        False,
        assignment_regex("pwd|pass|passphrase|pin|access_key", VALUE_CHAR + "{4,}"),
    ),
    Pattern("random_key", SECRET, False, RANDOM_KEY),
    Pattern(
        "authorization",
        SECRET,
        False,
        assignment_regex("authorization", rf"(?:bearer|basic)\x20++{VALUE_CHAR}{{8,}}"),
    ),
    Pattern("url_password", SECRET, False, rf"{AFTER_URL_USER}{URL_PASSWORD}++(?=@)"),
    Pattern(
        "url_user", IDENTIFIER, False, rf"(?<=://){URL_USER}++(?=:{URL_PASSWORD}++@)"
    ),
    Pattern("url_host", ENDPOINT, False, rf"{AFTER_URL_PASSWORD}[\w.:\[\]-]++"),
    Pattern(
        "account",
        IDENTIFIER,
        False,
        assignment_regex(
            "user(?:_?name)?|login|(?:client|key|app)_?id", r"[\w.@-]{2,}"
        ),
    ),
    Pattern(
        "url", ENDPOINT, False, r"(?i)(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s\"'<>]++"
    ),
    Pattern(
        "host",
        ENDPOINT,
        False,
        assignment_regex("host(?:name)?|server|endpoint", "[a-z0-9][a-z0-9.:-]*+(?!/)"),
    ),
    Pattern(
        "address",
        ENDPOINT,
        False,
        r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}+(?::[0-9]{1,5})?(?![0-9])",
    ),
    Pattern("boundary", BOUNDARY, False, r"\n[\x20\t\r]*+(?=\n|\[[\w .-]{1,80}\])"),
]
PATTERN_FIELDS = ["kind", "role", "is_base"]
SPAN_TYPE = "struct<start: long, end: long, kind: string, role: string, is_base: boolean, is_linked: boolean>"


def scan_secrets(docs_df: DataFrame, reach: int = 200) -> DataFrame:
    """Add a `spans` column with the credential parts in each `text`, sorted by `start` and then by `PATTERNS` order.

    Spans have the `SPAN_TYPE` schema. Offsets are zero-based, in code points, and `end` is exclusive. Matches of one
    kind are leftmost and non-overlapping. A part `is_linked` if a complementary part in its scope is at most `reach`
    characters away and does not overlap it. A null or empty text has no spans. `doc_id` may be null or duplicated.
    """
    parts_df = stage(_extract_credential_parts(docs_df))
    findings_df = join_results(
        parts_df, _find_linked_parts(parts_df, reach), _part_key()
    ).filter(F.col("is_base") | F.col("is_linked"))
    span = F.struct(
        "start",
        "end",
        "kind",
        "role",
        "is_base",
        F.col("is_linked").isNotNull().alias("is_linked"),
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "pattern", span.alias("span")))
    )
    spans_df = findings_df.groupBy(*document_key()).agg(
        sorted_spans["span"].alias("spans")
    )
    empty_spans = F.array().cast(f"array<{SPAN_TYPE}>")
    return join_results(docs_df, spans_df, document_key()).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def _extract_credential_parts(docs_df: DataFrame) -> DataFrame:
    """Extract all matches, with their offsets and scope, from texts that contain a secret or a base match.

    Spark's regex extraction does not return offsets. Matches and the gaps between them cover the whole text, so
    offsets are computed as cumulative sums of their lengths.
    """
    # Every finding requires a base or secret match, so skip the remaining patterns for texts that have neither.
    prefilters = [
        F.col("text").rlike(pattern.regex)
        for pattern in PATTERNS
        if pattern.is_base or pattern.role == SECRET
    ]
    matches_df = (
        docs_df.filter(F.array_contains(F.array(*prefilters), True))
        .select(
            *alias_columns(document_key()),
            F.posexplode(F.array(*map(_pattern_matches, PATTERNS))).alias(
                "pattern", "matches"
            ),
        )
        .select(
            *document_key(),
            "pattern",
            F.posexplode("matches").alias("ordinal", "match"),
        )
        .select(*document_key(), "pattern", "ordinal", "match.*")
        .filter(F.col("length").isNotNull())
        .distinct()
    )

    doc_window = Window.partitionBy(*document_key())
    pattern_window = Window.partitionBy(*document_key(), "pattern").orderBy("ordinal")
    pattern_cols = {
        name: F.get(F.lit([getattr(pattern, name) for pattern in PATTERNS]), "pattern")
        for name in PATTERN_FIELDS
    }
    return (
        matches_df.repartition(*document_key())
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(pattern_window))
        .withColumns({"start": F.col("end") - F.col("length"), **pattern_cols})
        .withColumn(
            "scope",
            F.count_if(F.col("role") == BOUNDARY).over(doc_window.orderBy("start")),
        )
        .filter(F.col("counts") & (F.col("role") != BOUNDARY))
        .select(*document_key(), "scope", "pattern", "start", "end", *pattern_cols)
    )


def _pattern_matches(pattern: Pattern) -> Column:
    """Return an array of each match's preceding `gap`, `length` and validity flag (`counts`), plus the trailing gap."""
    regex = F.lit(pattern.regex)

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern.regex, pattern.value_group)
            if pattern.value_group
            else match
        )
        lengths = F.length(gap).alias("gap"), F.length(match).alias("length")
        return F.struct(
            *lengths, (F.length(value) >= pattern.min_value).alias("counts")
        )

    return F.zip_with(
        F.split("text", regex),
        F.regexp_extract_all("text", regex, 0),
        build_match_struct,
    )


def _find_linked_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return the keys of parts that have a complementary part nearby, using a binned range join within each scope.

    Each part searches the interval after it for a complementary part's start, and the interval before it for an end.
    Both intervals are one bin wide, so they cover a prefix or suffix of every bin they overlap. Only the minimum and
    maximum offset of each bin are therefore needed, and the join produces at most four rows per part regardless of
    match density.
    """
    bin_size = reach + 1
    is_secret = F.col("role") == SECRET
    edge_offsets = F.create_map(F.lit("start"), "start", F.lit("end"), "end")
    bin_bounds_df = (
        parts_df.select(
            *document_key(),
            "scope",
            is_secret.alias("secret"),
            F.explode(edge_offsets).alias("edge", "at"),
        )
        .groupBy(
            *document_key(),
            "scope",
            "secret",
            "edge",
            F.floor(F.col("at") / bin_size).alias("stretch"),
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )

    lower_bounds = F.create_map(
        F.lit("start"), "end", F.lit("end"), F.col("start") - reach
    )
    low, high = F.col("low"), F.col("low") + reach
    ranges_df = parts_df.select(
        "*", (~is_secret).alias("secret"), F.explode(lower_bounds).alias("edge", "low")
    ).withColumn(
        "stretch",
        F.explode(F.sequence(F.floor(low / bin_size), F.floor(high / bin_size))),
    )
    join_keys = {
        name: F.col(name)
        for name in (*document_key(), "scope", "secret", "edge", "stretch")
    }
    linked_df = join_results(ranges_df, bin_bounds_df, join_keys).filter(
        F.col("first").between(low, high) | F.col("last").between(low, high)
    )
    return linked_df.select(*_part_key(), F.lit(True).alias("is_linked")).distinct()


def _part_key() -> dict[str, Column]:
    return {name: F.col(name) for name in (*document_key(), "pattern", "start")}
