"""Text normalization for comparisons that ignore formatting differences."""

from string import ascii_lowercase, ascii_uppercase


def strip_carriage_return(line: str) -> str:
    """Remove one trailing carriage return, if present."""
    return f"IF(endswith({line}, '\\r'), left({line}, length({line}) - 1), {line})"


def ascii_lower(text: str) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def folded(text: str) -> str:
    """Trim spaces and lowercase the text. Empty strings become null."""
    return f"nullif(lower(trim({text})), '')"


def collapse_spaces(text: str) -> str:
    """Replace consecutive spaces with a single space."""
    return f"regexp_replace({text}, ' {{2,}}', ' ')"


def normalize_nfc(text: str) -> str:
    """Normalize text to Unicode NFC.

    Spark has no built-in function for this, but bundles the ICU library for its collations.
    ASCII text is already in NFC, so it skips the call.
    """
    normalized = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {text}, false)"
    return f"IF(octet_length({text}) > length({text}), {normalized}, {text})"
