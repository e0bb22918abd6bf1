"""Strict field parsing and title normalization. Malformed input returns null instead of raising an error."""

ID_PATTERN = "[0-9]{1,18}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
BRACKETED_YEAR_PATTERN = r"\(([0-9]{4})\)"

# Whitespace in titles: ASCII whitespace and separator control characters, next line (NEL) and all Unicode spaces.
WHITE_SPACE = r"\s\x1c-\x1f\x85\p{Z}"
LATIN1_UPPERCASE = "".join(filter(str.isupper, bytes(range(256)).decode("iso-8859-1")))


def trim_line(line: str) -> str:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return rf"btrim({line}, ' \t\r')"


def latin1_line(raw_line: str) -> str:
    """Decode ISO-8859-1 bytes and strip trailing carriage returns."""
    return rf"trim(TRAILING '\r' FROM decode({raw_line}, 'ISO-8859-1'))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_as(text: str, pattern: str, sql_type: str) -> str:
    """Cast the text to ``sql_type`` if it fully matches the pattern, otherwise return null."""
    return f"IF({matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def parse_id(text: str) -> str:
    """Parse an id of up to 18 ASCII digits, which always fits in a BIGINT."""
    return parse_as(text, ID_PATTERN, "BIGINT")


def normalize_title(title: str) -> str:
    """Normalize an ISO-8859-1 title by lowercasing it, removing punctuation and collapsing whitespace."""
    # For Latin-1, translate is equivalent to lower and avoids the seconds spent loading the Unicode tables.
    lowered = f"translate({title}, '{LATIN1_UPPERCASE}', '{LATIN1_UPPERCASE.lower()}')"
    words = rf"regexp_replace({lowered}, r'[^\p{{L}}\p{{N}}_{WHITE_SPACE}]', '')"
    return f"trim(regexp_replace({words}, r'[{WHITE_SPACE}]+', ' '))"


def extract_title_year(title: str) -> str:
    """Extract the first parenthesized year from a title."""
    return f"try_cast(regexp_extract({title}, r'{BRACKETED_YEAR_PATTERN}', 1) AS INT)"


def strip_trailing_year(title: str) -> str:
    """Remove a trailing parenthesized year from a title."""
    return (
        rf"regexp_replace({title}, r'{BRACKETED_YEAR_PATTERN}[{WHITE_SPACE}]*\z', '')"
    )
