"""Column functions for lines, payloads, labels and tokens.

Every function maps Columns to a Column and stays inside Spark's JVM
expression engine, so Catalyst can push, prune and code-generate around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation removed by token normalisation: comma, full stop, colon,
# semicolon and double quote.
NORMALIZE_PUNCTUATION = ',.:;"'

# A decimal number as a label field may spell it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings that still "read as a number".
_NONFINITE_RE = r"^(?i)[+-]?(nan|inf|infinity)$"

# A JSON string literal is checked in two flat steps (no repeated groups, so
# the regex engine never recurses on long payloads): every valid escape is
# replaced by one plain character, then what remains must be a quote, plain
# characters and a quote, with optional JSON white space around.
_JSON_ESCAPE_RE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_JSON_PLAIN_RE = r'^[ \t\n\r]*"[^"\\\x00-\x1f]*"[ \t\n\r]*$'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------
# lines and payloads
# --------------------------------------------------------------------------


def rstrip_whitespace(col: Column | str) -> Column:
    """Remove all trailing Unicode white space (spaces, tabs, CR, NBSP...)."""
    return F.regexp_replace(_c(col), r"(?U)\s+\z", "")


def lenient_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, turning each invalid sequence into U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_c(col).cast("string"))


def clean_line(col: Column | str) -> Column:
    """A corpus line as the producer sends it: bytes decoded leniently, trailing white space removed."""
    return rstrip_whitespace(lenient_utf8(_c(col)))


def strip_quotes(col: Column | str) -> Column:
    """Delete every double quote, leaving JSON escapes undecoded."""
    return F.replace(_c(col), F.lit('"'), F.lit(""))


def is_json_string_literal(col: Column | str) -> Column:
    """True when the text is exactly one JSON string literal."""
    return F.regexp_replace(_c(col), _JSON_ESCAPE_RE, "x").rlike(_JSON_PLAIN_RE)


def json_string_value(col: Column | str) -> Column:
    """The decoded value of a JSON string literal, or null when it is not one."""
    c = _c(col)
    return F.when(
        is_json_string_literal(c),
        F.try_variant_get(F.try_parse_json(c), "$", "string"),
    )


# A character that JSON output never contains raw (control characters are
# always escaped), used to mask escaped backslashes while hex digits change case.
_MASK = "\u0001"


def json_string_literal(col: Column | str) -> Column:
    """Encode text as an ASCII-only JSON string literal.

    Quote, backslash and \\b \\f \\n \\r \\t use their two-character forms;
    other code points below U+0020 and every code point above U+007F become
    ``\\uXXXX`` with lower-case hex digits, code points above U+FFFF a
    surrogate pair. Spark's JSON writer does the escaping with code points for
    non-ASCII characters; its upper-case hex digits are then lower-cased
    inside escapes only. Escaped backslashes are masked first, so every
    remaining ``\\u`` starts an escape. Whole-string operations only, no
    per-character arrays.
    """
    c = _c(col)
    js = F.to_json(F.array(c), {"writeNonAsciiCharacterAsCodePoint": "true"})
    body = F.substring(js, F.lit(2), F.length(js) - F.lit(2))
    masked = F.replace(body, F.lit("\\\\"), F.lit(_MASK))
    for upper in "ABCDEF":
        masked = F.regexp_replace(masked, r"(?<=\\u[0-9a-fA-F]{0,3})" + upper, upper.lower())
    out = F.replace(masked, F.lit(_MASK), F.lit("\\\\"))
    return F.when(c.isNotNull(), out)


# --------------------------------------------------------------------------
# fields and labels
# --------------------------------------------------------------------------


def has_comma(col: Column | str) -> Column:
    return F.instr(_c(col), ",") > 0


def field(col: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) field of a split at every comma, or null."""
    return F.get(F.split(_c(col), ",", -1), index)


def before_last_comma(col: Column | str) -> Column:
    c = _c(col)
    return F.regexp_extract(c, r"(?s)^(.*),", 1)


def after_last_comma(col: Column | str) -> Column:
    c = _c(col)
    return F.regexp_extract(c, r"(?s),([^,]*)$", 1)


def label_number(col: Column | str) -> Column:
    """The trimmed field read as a number: finite decimals, NaN or infinities; else null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_DECIMAL_RE) | t.rlike(_NONFINITE_RE), t.try_cast("double"))


def finite_label_number(col: Column | str) -> Column:
    t = F.trim(_c(col))
    v = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL_RE) & (F.abs(v) < float("inf")), v)


def binary_label(col: Column | str) -> Column:
    """0.0 or 1.0 when the trimmed field reads as that number, else null."""
    v = finite_label_number(col)
    return F.when(v.isin(0.0, 1.0), v)


# --------------------------------------------------------------------------
# tokens
# --------------------------------------------------------------------------


def tokenize(col: Column | str) -> Column:
    """Split on the single space character; repeated spaces give empty tokens."""
    return F.split(_c(col), " ", -1)


def is_non_ascii(tok: Column) -> Column:
    return tok.rlike(r"[^\x00-\x7F]")


def is_social(tok: Column) -> Column:
    return (F.instr(tok, "#") > 0) | (F.instr(tok, "@") > 0)


def is_https_stream(tok: Column) -> Column:
    """The stream rule: any occurrence of ``https``, case-sensitive."""
    return F.instr(tok, "https") > 0


def is_https_corpus(tok: Column) -> Column:
    """The corpus rule: the last ``https`` starts at position 0."""
    return tok.startswith("https") & (F.instr(F.substring(tok, 2, 1 << 30), "https") == 0)


def drop_reason(tok: Column, url_rule: str = "stream") -> Column:
    """The first rule that drops a token, or null when the token is kept."""
    https = is_https_stream(tok) if url_rule == "stream" else is_https_corpus(tok)
    return (
        F.when(is_non_ascii(tok), F.lit("non_ascii"))
        .when(is_social(tok), F.lit("social"))
        .when(https, F.lit("https"))
    )


def keep_token(tok: Column, url_rule: str = "stream") -> Column:
    https = is_https_stream(tok) if url_rule == "stream" else is_https_corpus(tok)
    return ~is_non_ascii(tok) & ~is_social(tok) & ~https


def kept_tokens(tokens: Column | str, url_rule: str = "stream") -> Column:
    return F.filter(_c(tokens), lambda t: keep_token(t, url_rule))


def normalize_token(tok: Column) -> Column:
    """Remove the listed punctuation, then lower-case."""
    return F.lower(F.translate(tok, NORMALIZE_PUNCTUATION, ""))


# --------------------------------------------------------------------------
# time
# --------------------------------------------------------------------------


def tick_of(ts: Column | str) -> Column:
    """Whole seconds since the Unix epoch, rounded down."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(1_000_000)).cast("long")


def seconds_ts(tick: Column | str) -> Column:
    return F.timestamp_seconds(_c(tick))
