"""String, number and URL rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.config import DEFAULT_CONTENT_TYPE, MAX_REQUEST_BYTES, MAX_SAFE_NAME

# JavaScript white space (what String.prototype.trim and \s strip), as a Java
# regex character-class body: tab to carriage return, space, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space, byte-order mark.
WS = r"\x09-\x0D\x20\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """Strip JavaScript white space from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(_c(c), rf"\A[{WS}]+|[{WS}]+\z", "")


def email_ok(c) -> Column:
    """No white space, one '@' with text before it, and a '.' with text on each
    side somewhere after it. Written without nested quantifiers over the same
    characters so it never backtracks quadratically on runs of dots."""
    return F.coalesce(_c(c).rlike(rf"\A[^{WS}@]+@[^{WS}@][^{WS}@.]*\.[^{WS}@]+\z"), F.lit(False))


def js_number(c) -> Column:
    """``Number(text)`` of JavaScript as a double: white space ignored, empty
    or null is 0, decimal and exponent forms, 0x/0o/0b integers, signed
    Infinity; anything else is NaN."""
    s = js_trim(F.coalesce(_c(c), F.lit("")))
    dec = s.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")
    hexd = F.regexp_extract(s, r"\A0[xX]0*([0-9a-fA-F]+)\z", 1)
    octd = F.regexp_extract(s, r"\A0[oO]0*([0-7]+)\z", 1)
    bind = F.regexp_extract(s, r"\A0[bB]0*([01]+)\z", 1)

    def radix(digits: Column, base: int, max_len: int) -> Column:
        # conv() is exact up to 64 bits; longer digit strings are far past any limit.
        return F.when(F.length(digits) > max_len, F.lit(float("inf"))) \
                .otherwise(F.conv(digits, base, 10).cast("double"))

    return (F.when(s == "", F.lit(0.0))
            .when(dec, s.cast("double"))
            .when(s.rlike(r"\A0[xX]0*[0-9a-fA-F]+\z"), radix(hexd, 16, 15))
            .when(s.rlike(r"\A0[oO]0*[0-7]+\z"), radix(octd, 8, 20))
            .when(s.rlike(r"\A0[bB]0*[01]+\z"), radix(bind, 2, 60))
            .when(s.isin("Infinity", "+Infinity"), F.lit(float("inf")))
            .when(s == "-Infinity", F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def too_large(c, limit: int = MAX_REQUEST_BYTES) -> Column:
    """A declared length that is finite and over the limit. NaN and Infinity pass."""
    n = js_number(c)
    return (~F.isnan(n)) & (n != float("inf")) & (n > F.lit(float(limit)))


def pdf_name(c) -> Column:
    """File name ending in .pdf in any case (and nothing after it)."""
    return F.coalesce(_c(c).rlike(r"(?i)\.pdf\z"), F.lit(False))


def safe_name(c) -> Column:
    """Storage-safe file name: each run of characters other than ASCII letters,
    digits, '_', '.', '-' and space becomes one '_', cut to 120 characters,
    empty becomes 'file'."""
    s = F.regexp_replace(F.coalesce(_c(c), F.lit("")), r"[^A-Za-z0-9_.\- ]+", "_")
    s = F.substring(s, 1, MAX_SAFE_NAME)
    return F.when(s == "", F.lit("file")).otherwise(s)


def content_type(mime) -> Column:
    """Stored content type: the declared MIME type, or the generic binary type."""
    m = _c(mime)
    return F.when(m.isNull() | (m == ""), F.lit(DEFAULT_CONTENT_TYPE)).otherwise(m)


def uri_encode(c) -> Column:
    """encodeURIComponent: percent-encode UTF-8 bytes of everything except
    ASCII letters, digits and - _ . ! ~ * ' ( ). Spark's url_encode is the
    form encoding, so undo its differences."""
    s = F.url_encode(_c(c))
    for a, b in (("+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def url_component_decode(c) -> Column:
    """Query-string decoding: '+' is a space, %XX sequences are UTF-8 bytes
    (invalid sequences become U+FFFD), a '%' without two hex digits stays."""
    escaped = F.regexp_replace(_c(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def query_param(url, name: str) -> Column:
    """Decoded value of the first query parameter called exactly ``name``
    ('' when absent). The query is the text between the first '?' and the next
    '#'; names and values are decoded; a parameter without '=' has value ''."""
    query = F.regexp_extract(_c(url), r"\A[^?]*\?([^#]*)", 1)
    pairs = F.transform(F.split(query, "&"), lambda p: F.struct(
        url_component_decode(F.substring_index(p, "=", 1)).alias("k"),
        p.alias("raw")))
    first = F.try_element_at(F.filter(pairs, lambda kv: kv["k"] == F.lit(name)), F.lit(1))
    value = F.regexp_extract(first["raw"], r"(?s)\A[^=]*=(.*)\z", 1)
    return F.coalesce(url_component_decode(value), F.lit(""))


def url_origin(url) -> Column:
    """Origin of an absolute http or https address as a browser computes it: scheme
    and host in lower case, the port unless it is the scheme's own. Null for anything
    else. Non-ASCII hosts take their xn-- form by the older IDNA rules, under which
    the German sharp s is written ss."""
    u = F.regexp_replace(F.regexp_replace(_c(url), r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""), r"[\t\n\r]", "")
    address = r"(?is)\A(https?):[/\\]*([^/\\?#]*)"
    scheme = F.lower(F.regexp_extract(u, address, 1))
    place = F.regexp_replace(F.regexp_extract(u, address, 2), r"(?s)\A.*@", "")
    parts = r"(?s)\A(\[[0-9A-Fa-f:.]+\]|[^:\[\]]+)(?::([0-9]*))?\z"
    host = F.try_url_decode(F.replace(F.regexp_extract(place, parts, 1), F.lit("+"), F.lit("%2B")))
    host = F.lower(F.when(F.rlike(host, F.lit(r"\A[\x00-\x7F]*\z")), host)
                   .otherwise(F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), host)))
    port = F.regexp_extract(place, parts, 2)
    number = F.when(port != "", port).otherwise(F.when(scheme == "https", F.lit("443")).otherwise(F.lit("80"))).try_cast("int")
    own = number == F.when(scheme == "https", F.lit(443)).otherwise(F.lit(80))
    sound = (scheme != "") & F.rlike(host, F.lit(r"\A[^\x00-\x20#%/:<>?@\\^|\x7F]+\z|\A\[.*\]\z")) & (number <= 65535)
    return F.when(sound, F.concat(scheme, F.lit("://"), host, F.when(own, F.lit("")).otherwise(F.concat(F.lit(":"), number.cast("string")))))


def html_escape(c) -> Column:
    """Escape the five HTML-special characters, ampersand first."""
    s = _c(c)
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def initials(c) -> Column:
    """Upper-cased first characters of the first two words (JavaScript white
    space separates words)."""
    words = F.filter(F.split(_c(c), rf"[{WS}]+"), lambda w: w != "")
    return F.array_join(F.transform(F.slice(words, 1, 2), lambda w: F.upper(F.left(w, F.lit(1)))), "")


def kilobytes(size) -> Column:
    """Size in KB, halves rounded up."""
    return F.floor((_c(size) + 512) / 1024).cast("long")


def base_name(key) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(key), "/", -1)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(1e6)


# Ingest ids carry milliseconds since this instant (UTC) above their low 22 bits.
INGEST_EPOCH = "2024-01-01 00:00:00"
INGEST_SHIFT = 22


def ingest_time(request_id: str) -> Column:
    """When a request was logged, from its id."""
    return F.timestamp_add("MILLISECOND", F.shiftright(request_id, INGEST_SHIFT), F.lit(INGEST_EPOCH).cast("timestamp_ntz"))
