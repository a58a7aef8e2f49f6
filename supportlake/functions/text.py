"""Column expressions for document text: the cleaning rules, terms and hashing.

Patterns use explicit character classes and Java's UNIX_LINES flag ``(?d)``
where lines matter, so only LF ends a line.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Terms: maximal runs of ASCII letters and digits, Hangul syllables
# (U+AC00 to U+D7A3), '_', '#' and '@', after lower-casing.
TERM_PATTERN = r"[a-z0-9\x{AC00}-\x{D7A3}_#@]+"

# Number of hash slots of sparse vectors.
SLOTS = 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


#: Text bytes that are Python strings at one time, unless a single text is longer.
SLICE_BYTES = 1 << 20


def _by_slices(texts: pa.Array, change: Callable, kind: pa.DataType) -> pa.Array:
    """``change`` applied to every text. Only a slice of the batch is held as Python objects."""
    done, low = [], 0
    step = max(1, len(texts) * SLICE_BYTES // max(1, texts.nbytes))
    while low < len(texts):
        done.append(pa.array([change(text) for text in texts.slice(low, step).to_pylist()], kind))
        low += step
    return pa.concat_arrays(done) if done else pa.array([], kind)


def term_tokens(col) -> Column:
    """Terms of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(TERM_PATTERN), 0)


def item_terms() -> Column:
    """Terms of an item's title and body in lower case, repeats included."""
    return term_tokens(F.concat(F.coalesce("title", F.lit("")), F.lit("\n"), F.coalesce("body", F.lit(""))))


def md5_slot(col) -> Column:
    """MD5 of the term's UTF-8 bytes as an unsigned 128-bit integer, modulo ``SLOTS``."""
    digest, rest = F.md5(_c(col)), F.lit(0).cast("bigint")
    # Eight hex digits at a time, so that every step fits a long.
    for start in (1, 9, 17, 25):
        rest = (rest * (2**32 % SLOTS) + F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")) % SLOTS
    return rest.cast("int")


# ---------------------------------------------------------------- rule 6: HTML

SCRIPT_BLOCK = r"(?is)<script.*?</script>"
SIMPLE_TAG = r"</?[A-Za-z][^<>]*>"


def strip_html(col) -> Column:
    """Remove script blocks (to the first closing tag), then simple tags."""
    return F.regexp_replace(F.regexp_replace(_c(col), SCRIPT_BLOCK, ""), SIMPLE_TAG, "")


# ---------------------------------------------------------------- rule 5: links

MD_LINK = r"\[([^\]\n]*)\]\(([^ \t\n\r\f\x0B)]+)\)"


def flatten_links(col) -> Column:
    """``[label](url)`` becomes ``label (url)``; bare URLs stay."""
    return F.regexp_replace(_c(col), MD_LINK, "$1 ($2)")


# ---------------------------------------------------------------- rule 4: code

FENCED_BLOCK_DOTALL = r"(?dms)^```[^\n]*\n(.*?)^[ \t]*```[ \t\r]*$"


def code_blocks(col) -> Column:
    """Inner text of each closed fenced block, in order."""
    inner = F.regexp_extract_all(_c(col), F.lit(FENCED_BLOCK_DOTALL), 1)
    return F.coalesce(F.transform(inner, lambda x: F.regexp_replace(x, r"\r?\n\z", "")),
                      F.array().cast("array<string>"))


def strip_code_blocks(col) -> Column:
    """The text with each closed fenced block, fences included, replaced by an empty line."""
    return F.regexp_replace(_c(col), FENCED_BLOCK_DOTALL, "")


# ---------------------------------------------------------------- rule 1: characters


def _nfkc_one(x):
    return None if x is None else unicodedata.normalize("NFKC", x)


@F.arrow_udf(StringType())
def nfkc(texts: pa.Array) -> pa.Array:
    """Unicode NFKC (no built-in Spark function does this)."""
    return _by_slices(texts, _nfkc_one, pa.string())


def normalize_chars(col) -> Column:
    """NFKC, then LF line ends, no control/format characters, tidy spaces and lines."""
    x = nfkc(_c(col))
    x = F.regexp_replace(x, r"\r\n?", "\n")
    # Characters that a removed one kept apart may combine now.
    x = nfkc(F.regexp_replace(x, r"[\p{Cc}\p{Cf}&&[^\n\t]]", ""))
    x = F.regexp_replace(x, r"\t", " ")
    x = F.regexp_replace(x, r" {2,}", " ")
    x = F.regexp_replace(x, r"(?dm)^ +| +$", "")
    x = F.regexp_replace(x, r"\n{3,}", "\n\n")
    return F.regexp_replace(x, r"^\n+|\n+\z", "")


# ---------------------------------------------------------------- rule 2: decoration

# Emoji and ornament code points: pictographs, symbols and dingbats, regional
# indicators, variation selectors, the zero-width joiner, the keycap mark and
# tag characters, plus other-symbol letters outside Hangul.
DECORATION = (r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{2300}-\x{23FF}"
              r"\x{25A0}-\x{25FF}\x{FE00}-\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}"
              r"\x{3030}\x{303D}\x{3297}\x{3299}]")


def strip_decoration(col) -> Column:
    """Remove emoji and decorative symbols, then the spaces they leave doubled."""
    x = F.regexp_replace(_c(col), DECORATION, "")
    x = F.regexp_replace(x, r" {2,}", " ")
    return F.regexp_replace(x, r"(?dm) +$", "")


# ---------------------------------------------------------------- rule 3: markdown


# Possessive quantifiers keep the stack flat, however long a line is.
# A line of three or more '-', '*' or '_' (the same character), spaces allowed between.
HORIZONTAL_RULE = r"(?dm)^[ \t]*(?:(?:-[ \t]*+){3,}+|(?:\*[ \t]*+){3,}+|(?:_[ \t]*+){3,}+)$"


def normalize_markdown(col) -> Column:
    """Keep headings and lists, unwrap quotations.

    Quote markers are removed, ATX headings get one space and lose closing
    hashes, ``*``/``+`` bullets become ``-``, bold markers and horizontal
    rules are dropped.
    """
    x = F.regexp_replace(_c(col), r"(?dm)^[ \t]{0,3}(?:>[ \t]?+)++", "")
    x = F.regexp_replace(x, r"(?dm)^[ \t]{0,3}(#{1,6})[ \t]+(.*?)[ \t]*#*[ \t]*$", "$1 $2")
    x = F.regexp_replace(x, r"(?dm)^([ \t]*)[*+][ \t]+", "$1- ")
    x = F.regexp_replace(x, r"\*\*([^*\n]+)\*\*", "$1")
    x = F.regexp_replace(x, r"__([^_\n]+)__", "$1")
    return F.regexp_replace(x, HORIZONTAL_RULE, "")


# ---------------------------------------------------------------- rule 9: short lines


def _merged(text: str | None, min_len: int) -> str | None:
    if text is None:
        return None
    out: list[list[str]] = []
    length = 0
    for line in text.split("\n"):
        blank = not line.strip(" ")
        if out and not blank and 0 < length < min_len:
            out[-1].append(line)
            length += 1 + len(line)
        else:
            out.append([line])
            length = 0 if blank else len(line)
    return "\n".join(" ".join(parts) for parts in out)


def merge_short_lines(col, min_len: int) -> Column:
    """Join a line to the previous output line while that line is shorter than ``min_len``.

    Blank lines stay and separate paragraphs.  One pass over the lines.
    """
    @F.arrow_udf(StringType())
    def merged(texts: pa.Array) -> pa.Array:
        return _by_slices(texts, lambda text: _merged(text, int(min_len)), pa.string())

    return merged(_c(col))


# ---------------------------------------------------------------- rule 8: composition

# Heading written before a document's title, per document type.
TITLE_PREFIX = {"ISSUE": "[ISSUE] ", "PR": "[PR] ", "COMMENT": "[COMMENTS] "}


def join_parts(*parts) -> Column:
    """Non-empty parts joined by a blank line (a NULL part counts as empty)."""
    arr = F.array(*[_c(p) for p in parts])
    return F.array_join(F.filter(arr, lambda x: x.isNotNull() & (x != F.lit(""))), "\n\n")


def compose_text(doc_type, title, body) -> Column:
    """Title and body in one text, the title marked with its document type."""
    t = _c(title)
    prefix = F.lit("")
    for kind, p in TITLE_PREFIX.items():
        prefix = F.when(_c(doc_type) == F.lit(kind), F.lit(p)).otherwise(prefix)
    titled = F.when(t.isNotNull() & (t != F.lit("")), F.concat(prefix, t))
    return join_parts(titled, body)


# ---------------------------------------------------------------- rule 10: chunks

_BOUNDARY = re.compile(r"\n|[.!?][ \t\n]")


def chunk_spans(text: str | None, max_chars: int = 3600, overlap: int = 540,
                min_fill: int = 1800) -> list[tuple[int, int]]:
    """Sentence-aligned ``(start, end)`` code-point spans of one text.

    A boundary is the offset just after a newline, or after '.', '!' or '?'
    and one space, tab or newline.  A chunk ends at the text's end when that
    is close enough, else at the last boundary in ``(s+min_fill, s+max_chars]``,
    else at ``s+max_chars``; the next one starts at the first boundary in
    ``[e-overlap, e)``, else at ``e-overlap``.
    """
    if not text:
        return []
    import bisect
    n = len(text)
    bounds = sorted({m.end() for m in _BOUNDARY.finditer(text)})
    spans = []
    s = 0
    while True:
        if n <= s + max_chars:
            spans.append((s, n))
            return spans
        hi = bisect.bisect_right(bounds, s + max_chars)
        e = bounds[hi - 1] if hi > 0 and bounds[hi - 1] > s + min_fill else s + max_chars
        spans.append((s, e))
        lo = bisect.bisect_left(bounds, e - overlap)
        s = bounds[lo] if lo < len(bounds) and bounds[lo] < e else e - overlap


def chunk_texts(col, max_chars: int = 3600, overlap: int = 540) -> Column:
    """``array<struct<start,text>>`` of a text's chunks (see ``chunk_spans``)."""
    min_fill = max_chars // 2

    kind = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<start:int,text:string>>")
    def chunks(texts: pa.Array) -> pa.Array:
        return _by_slices(texts, lambda text: [{"start": a, "text": text[a:b]} for a, b in
                                               chunk_spans(text, max_chars, overlap, min_fill)], kind)

    return chunks(_c(col))


def preview(col, chars: int = 200) -> Column:
    """First ``chars`` characters, newlines as spaces, trimmed, '...' when cut."""
    c = _c(col)
    head = F.regexp_replace(F.regexp_replace(F.substring(c, 1, chars), r"\n", " "),
                            r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z", "")
    return F.when(F.length(c) > F.lit(chars), F.concat(head, F.lit("..."))).otherwise(head)
