"""Text rules as JVM-side Column expressions.

Patterns carry ``(?U)`` so that word boundaries, ``\\s`` and ``\\d`` follow
Unicode classes (a no-break space is white space, an accented letter is a word
character), and ``(?d)`` so that only a line feed ends a line for ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocked word roots that match anywhere, also inside longer words, ignoring case.
BLOCKED_ROOTS = ["fuck", "shit", "damn", "asshole", "bitch", "crap", "bastard"]
# Blocked words that match only as whole words.
BLOCKED_WORDS = ["ass"]

# Values written into known answer placeholders.
PLACEHOLDER_VALUES = {
    "{{Order Number}}": "ORD-48213",
    "{{Invoice Number}}": "INV-77042",
}

# A template placeholder: '{{', one or more characters other than '}', '}}'.
PLACEHOLDER_PATTERN = r"\{\{[^}]+\}\}"
# A specific-looking case number: '#' and three or more ASCII digits.
CASE_NUMBER_PATTERN = r"#[0-9]{3,}"
LEAK_PATTERN = PLACEHOLDER_PATTERN + "|" + CASE_NUMBER_PATTERN

# Words for overlap measures: maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def unicode_pattern(pattern: str) -> str:
    """Make a stored (Python-style) pattern behave the same on the JVM."""
    return "(?idU)" + pattern


def blocklist_pattern(roots: list[str] = BLOCKED_ROOTS,
                      words: list[str] = BLOCKED_WORDS) -> str:
    """One case-insensitive pattern: roots anywhere, words only whole."""
    alternatives = [f"(?:{'|'.join(roots)})"] if roots else []
    alternatives += [rf"\b{w}\b" for w in words]
    return "(?iU)" + "|".join(alternatives)


def matches_blocklist(col: Column, pattern: str | None = None) -> Column:
    """True when the text holds a blocked root or word; NULL text is clean."""
    return F.coalesce(col.rlike(pattern or blocklist_pattern()), F.lit(False))


def humanize(col: Column) -> Column:
    """'check_REFUND_policy' -> 'Check refund policy' (only the first letter upper)."""
    spaced = F.translate(col, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 30)))


def clean_template_text(col: Column, values: dict[str, str] = PLACEHOLDER_VALUES) -> Column:
    """Fill known placeholders, delete other ones, collapse white space, trim."""
    out = col
    for placeholder, value in values.items():
        out = F.replace(out, F.lit(placeholder), F.lit(value))
    out = F.regexp_replace(out, PLACEHOLDER_PATTERN, "")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.trim(out)


def format_id(number: Column, prefix: str, width: int) -> Column:
    """Zero-padded id; numbers wider than ``width`` are written in full."""
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))


def leak_evidence(col: Column) -> Column:
    """Placeholders and case numbers in the text, leftmost first; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(LEAK_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def has_leak(col: Column) -> Column:
    return F.coalesce(col.rlike(LEAK_PATTERN), F.lit(False))


def word_set(col: Column) -> Column:
    """Distinct words of the text, each lower-cased once found: lower-casing can
    turn one letter into a letter and a mark (NULL stays NULL)."""
    words = F.regexp_extract_all(col, F.lit(WORD_PATTERN), F.lit(0))
    return F.array_distinct(F.transform(words, F.lower))


def jaccard_pct(a: Column, b: Column) -> Column:
    """100 x |a n b| / |a u b| for two word sets; two empty sets give 100."""
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")) \
        .when(union == 0, F.lit(100.0)) \
        .otherwise(F.lit(100.0) * inter / union)
